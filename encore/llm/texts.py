"""Shared helpers: functions over batches of rows, resource files, broadcasts."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import encore


@lru_cache(maxsize=1)
def _send_package(application: str, spark: SparkSession) -> None:
    """Give the application's Python workers a copy of this package."""
    package = os.path.dirname(os.path.abspath(encore.__file__))
    if os.path.isdir(package):  # else it was itself sent as an archive
        archive = os.path.join(tempfile.mkdtemp(prefix="encore-package-"), "encore")
        spark.sparkContext.addPyFile(
            shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))


def column_function(fn: Callable, returns: str) -> Callable[..., Column]:
    """A column function from ``fn``, which maps Arrow arrays to one as long."""
    spark = SparkSession.active()
    _send_package(spark.sparkContext.applicationId, spark)
    # Spark may repeat a deterministic function for every use of its result, in
    # filters and in other functions; these are too costly for that.
    return arrow_udf(fn, returns).asNondeterministic()


def map_batches(rows: DataFrame, fn: Callable, schema: str) -> DataFrame:
    """``rows.mapInArrow`` with this package at hand in the workers."""
    _send_package(rows.sparkSession.sparkContext.applicationId, rows.sparkSession)
    return rows.mapInArrow(fn, schema)


def per_text(fn: Callable, returns: str, arrow_type: pa.DataType) -> Callable[..., Column]:
    """A column function that maps every whole text with ``fn``; null reads as ''.

    ``returns`` and ``arrow_type`` are the same type for Spark and for Arrow.
    For a struct, ``fn`` returns a tuple in field order.
    """

    def apply(texts: pa.Array) -> pa.Array:
        values = [fn(text.as_py() or "") for text in texts]
        if not pa.types.is_struct(arrow_type):
            return pa.array(values, type=arrow_type)
        columns = zip(*values, strict=True) if values else [[] for _ in arrow_type]
        return pa.StructArray.from_arrays(
            [pa.array(column, type=field.type) for column, field in zip(columns, arrow_type, strict=True)],
            fields=list(arrow_type))

    apply.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return column_function(apply, returns)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass the tokenizer folder or set TOKENIZER_DIR")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()


def share(spark: SparkSession, content: object) -> Broadcast:
    """Broadcast a file, model or block whose size does not depend on the corpus."""
    return spark.sparkContext.broadcast(content)
