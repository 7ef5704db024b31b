"""Importance resampling: draws documents that read like a target collection.

Features of a text are its runs of 1 to 3 words, hashed into buckets. A
bucket's gain tells how much more common it is in the target than in the
corpus; a document's weight sums the gains of its features. Gumbel noise on the
weights turns "highest scores" into a random draw in proportion to them
(Xie et al., "Data Selection for Language Models via Importance Resampling", 2023).

Web texts repeat whole lines (menus, notices, licences). A newline never lies in
a word, so texts are cut into lines, each distinct line is counted once and its
counts are multiplied by its occurrences. Runs that go on from one line into the
next are added from the words at the lines' ends.

A run's hash comes from those of its words: CRC-32 is linear, so appending a
word is a table lookup and an exclusive or, for whole arrays at a time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import column_function, map_batches
from encore.operators.indexing import dense_index
from encore.session import checkpointed

BUCKETS = 10_000
LONGEST_RUN = 3
SLICE_BYTES = 4 << 20  # texts are worked on in slices of about this size

# Words are digits, letters and whatever is not ASCII. Other bytes part them;
# a newline also parts lines.
_WORD_BYTES = string.digits.encode() + string.ascii_lowercase.encode() + bytes(range(128, 256))
_NORMAL = bytes(b if b in _WORD_BYTES or b == 10 else 32 for b in bytes(range(256)).lower())


@lru_cache(maxsize=4096)
def _appended(n_bytes: int) -> np.ndarray:
    """Four tables of 256: what a CRC-32 becomes, byte by byte, when ``n_bytes`` follow."""
    zeros = bytes(n_bytes)
    table = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        values = table[bit // 8].reshape(-1, 2, 1 << bit % 8)
        values[:, 1] ^= np.uint32(crc32(zeros, 1 << bit) ^ crc32(zeros))
    return table


class Words(NamedTuple):
    """Distinct words: CRC-32 alone and with a space after it, and two rows of tables."""

    alone: np.ndarray
    spaced: np.ndarray
    tables: np.ndarray
    table: np.ndarray  # by word; the next row is for the word with a space

    @classmethod
    def of(cls, words: list[bytes]) -> Words:
        lengths, table = np.unique([len(word) for word in words], return_inverse=True)
        tables = [_appended(int(n) + space) for n in lengths for space in (0, 1)]
        return cls(np.array([crc32(word) for word in words], np.uint32),
                   np.array([crc32(b" ", crc32(word)) for word in words], np.uint32),
                   np.array(tables, np.uint32).reshape(-1, 4, 256), table * 2)

    def append(self, crc: np.ndarray, word: np.ndarray, spaced: bool) -> np.ndarray:
        """CRC-32 of texts with the CRCs ``crc``, each followed by a word."""
        row = self.table[word] + spaced
        result = (self.spaced if spaced else self.alone)[word]
        for byte in range(4):
            result = result ^ self.tables[row, byte, crc >> np.uint32(8 * byte) & np.uint32(255)]
        return result


class Slice(NamedTuple):
    """Some texts as lines. Arrays hold word numbers of distinct lines, one after the other."""

    words: Words
    word: np.ndarray
    start: np.ndarray  # of each distinct line in ``word``, and the end
    line: np.ndarray  # distinct line, for every line of every text
    text: np.ndarray  # text, for every line

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Slice:
        numbers: dict[bytes, int] = {}
        line, text = [], []
        for i, content in enumerate(texts):
            for one in (content or b"").translate(_NORMAL).split(b"\n"):
                line.append(numbers.setdefault(one, len(numbers)))
                text.append(i)
        vocabulary: dict[bytes, int] = {}
        word: list[int] = []
        start = [0]
        for one in numbers:
            word += [vocabulary.setdefault(w, len(vocabulary)) for w in one.split()]
            start.append(len(word))
        return cls(Words.of(list(vocabulary)), *(np.array(a, np.int64) for a in (word, start, line, text)))

    def runs(self, word: np.ndarray, within: np.ndarray,
             across: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Buckets of runs of words and the owners of the runs.

        A run lies within one owner by ``within`` and, if given, in more than
        one place by ``across``.
        """
        for n in range(1, LONGEST_RUN + 1):
            first = np.arange(len(word) - n + 1)
            last = first + n - 1
            keep = within[first] == within[last]
            if across is not None:
                keep &= across[first] != across[last]
            first = first[keep]
            crc = (self.words.spaced if n > 1 else self.words.alone)[word[first]]
            for step in range(1, n):
                crc = self.words.append(crc, word[first + step], spaced=step < n - 1)
            yield crc % BUCKETS, within[first]

    def in_lines(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs within the distinct lines, by line."""
        return self.runs(self.word, np.repeat(np.arange(len(self.start) - 1), np.diff(self.start)))

    def across_lines(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs that go from one line into the next, by text. They need only the
        first and last words of a line."""
        edge = LONGEST_RUN - 1
        length = np.diff(self.start)[self.line]
        kept = np.minimum(length, 2 * edge)
        place = np.repeat(np.arange(len(self.line)), kept)
        nth = np.arange(len(place)) - np.repeat(np.cumsum(kept) - kept, kept)
        nth += np.where(nth >= edge, (length - kept)[place], 0)
        return self.runs(self.word[self.start[self.line[place]] + nth], self.text[place], place)


def slices(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """``texts`` in runs of about SLICE_BYTES; a longer text is a run of its own."""
    size = np.cumsum([len(text or b"") for text in texts]) // SLICE_BYTES
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(size)) + 1):
        yield [texts[i] for i in part]


def _bucket_rows(counts: np.ndarray) -> pa.RecordBatch:
    bucket = np.flatnonzero(counts)
    return pa.record_batch({"bucket": bucket, "n": counts[bucket].astype(np.int64)})


def _count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Features of distinct lines, times the lines' occurrences."""
    counts = np.zeros(BUCKETS)
    for batch in batches:
        times = batch["times"].to_numpy()
        done = 0
        for lines in slices(batch["line"].to_pylist()):
            # Lines that differ only in case or punctuation are one line here.
            part = Slice.of(lines)
            occurrences = np.bincount(part.line, times[done:done + len(lines)], len(part.start) - 1)
            for bucket, line in part.in_lines():
                counts += np.bincount(bucket, occurrences[line], BUCKETS)
            done += len(lines)
    yield _bucket_rows(counts)


def _count_across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS)
    for batch in batches:
        for texts in slices(batch["text"].to_pylist()):
            for bucket, _ in Slice.of(texts).across_lines():
                counts += np.bincount(bucket, minlength=BUCKETS)
    yield _bucket_rows(counts)


def feature_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    texts = docs.select(F.col(text).alias("text"))
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''")
             .groupBy("line").agg(F.count("*").alias("times")))
    schema = "bucket long, n long"
    counted = map_batches(lines.select(F.col("line").cast("binary").alias("line"), "times"), _count_lines, schema)
    across = map_batches(texts.where("text like '%\n%'").select(F.col("text").cast("binary").alias("text")),
                         _count_across, schema)
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.union(across).groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def log_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    ratio = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(ratio))


def weigh(texts: list[bytes | None], gains: np.ndarray) -> np.ndarray:
    """Words, features and weight of each text, as three rows."""
    part = Slice.of(texts)
    n_lines = len(part.start) - 1
    by_line = np.zeros((3, n_lines))
    by_line[0] = np.diff(part.start)
    for bucket, line in part.in_lines():
        by_line[1] += np.bincount(line, minlength=n_lines)
        by_line[2] += np.bincount(line, gains[bucket], n_lines)
    result = np.array([np.bincount(part.text, row[part.line], len(texts)) for row in by_line])
    for bucket, text in part.across_lines():
        result[1] += np.bincount(text, minlength=len(texts))
        result[2] += np.bincount(text, gains[bucket], len(texts))
    return result.astype(np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A draw of ``percent`` % of the documents, preferring texts like those of ``target``.

    Returns for every document its id, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``: 1, 2, 3... for drawn documents by falling score, null
    for the others. Ties go to the smaller id. Documents under ``least_words``
    words are never drawn and do not count for the share, nor do those without
    an id, whose score is null. A null or empty text has weight 0. Rows that
    repeat a document share its rank. An empty target makes rare features count
    most. ``target`` has a column ``text``; other columns are not used.
    """
    gains = log_gains(feature_counts(docs, text), feature_counts(target))

    def weights(texts: pa.Array) -> pa.Array:
        parts = [weigh(part, gains) for part in slices(texts.to_pylist())] if len(texts) else []
        rows = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
        return pa.StructArray.from_arrays([pa.array(row) for row in rows], ["n_words", "n_features", "weight"])

    weigh_column = column_function(weights, "struct<n_words:long,n_features:long,weight:long>")
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256), 1, 8), 16, 10)
    gumbel = F.floor(-1000 * F.log(-F.log((noise.cast("double") + 0.5) / 2.0**32)))
    scored = checkpointed(docs.select(F.col(doc_id), weigh_column(F.col(text).cast("binary")).alias("w"))
                          .select(doc_id, "w.*", (F.col("w.weight") + gumbel).alias("score")))
    drawable = scored.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    order = dense_index(drawable.select(F.struct((-F.col("score")).alias("score"), F.col(doc_id).alias("id")).alias("key")),
                        "key", idx_col="place", sort_value=F.col("key.score"), what="documents")
    drawn = order.table.where(F.col("place") < order.count * percent // 100).select(
        F.col("key.id").alias(doc_id), (-F.col("key.score")).alias("score"), (F.col("place") + 1).cast("long").alias("rank"))
    return scored.join(drawn, [doc_id, "score"], "left").select(
        doc_id, "n_words", "n_features", "weight", "score", "rank")
