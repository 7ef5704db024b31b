"""RFC 4180 field handling as Spark column expressions.

A CSV export that arrives as one row per line is parsed with regular
expressions evaluated in the JVM, so parsing runs inside whole-stage code
generation and scales with the number of lines, with no Python per row.

Grammar (RFC 4180): a field is either quoted, ``"..."`` where a doubled quote
``""`` stands for one quote and commas are literal, or unquoted, holding no
comma and no quote. A line is one or more fields separated by commas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted field (doubled quotes inside) or an unquoted run of
# characters other than comma and quote. Possessive quantifiers keep the
# regex engine linear on long fields.
FIELD_RE = r'"(?:[^"]++|"")*+"|[^,"]*+'
# A whole line made only of well-formed fields separated by commas.
LINE_RE = rf"^(?:{FIELD_RE})(?:,(?:{FIELD_RE}))*+$"
# A signed decimal integer: optional minus sign, then digits.
INTEGER_RE = r"^-?[0-9]+$"
BYTE_ORDER_MARK = "﻿"


def strip_line(line: Column, first_line: Column) -> Column:
    """Drop one trailing carriage return, and a leading byte-order mark on line 1."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(first_line, F.regexp_replace(no_cr, f"^{BYTE_ORDER_MARK}", "")).otherwise(no_cr)


def is_well_formed(line: Column) -> Column:
    """True when every field of ``line`` follows the quoting rules."""
    return line.rlike(LINE_RE)


def raw_fields(line: Column) -> Column:
    """The fields of a well-formed ``line``, still quoted, as an array.

    A comma is prepended so that every field match starts with a separator and
    is never empty; this keeps empty leading and trailing fields.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({FIELD_RE})"), 1)


def unquote(field: Column) -> Column:
    """Field value: quotes removed and ``""`` turned into ``"`` for quoted
    fields; an empty unquoted field is null, an empty quoted field is ''."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"'))
            .when(field == "", F.lit(None).cast("string"))
            .otherwise(field))


def parse_long(text: Column) -> Column:
    """``text`` trimmed of spaces as a signed 64-bit integer, or null when it is
    not an optional minus sign and decimal digits within the 64-bit range."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_RE), trimmed.try_cast("long"))
