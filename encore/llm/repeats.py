"""Passages that repeat across documents, to the word.

Texts are cut into chunks where their content says so: at words where a gear
hash, which rolls over the last few words, is lowest among its neighbours. An
insertion shifts all later words but moves only the borders next to it, so equal
passages have equal chunks wherever they stand. Chunks are compared by digest.

Chunks end somewhere inside a passage, so a second step finds its exact ends:
stretches of MIN_WORDS words whose whole chunks all stand in other documents too
are compared themselves. Every such stretch holds a whole chunk, so none is missed.

Words are what stands between ASCII white space; the kind and amount of white
space does not matter. In scripts that put no spaces between words, each
character counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.texts import column_function, map_batches

MIN_WORDS = 45  # passages of 50 words, whose ends may have grown together with their surroundings
SLICE = 256  # texts whose rows are put out together
GEAR_WORDS = 4  # the gear hash shifts by 16 of 64 bits a word, so it forgets older ones
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Thai to Tibetan, Burmese, Khmer, Chinese, Japanese and Yi.
_UNSPACED = "\u0E00-\u0FFF\u1000-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF\U00020000-\U0003FFFF"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
_WORD = re.compile(rf"[{_UNSPACED}]|[^\x20\x09-\x0D{_UNSPACED}]+")


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word."""
    if text.isascii() or not _HAS_UNSPACED.search(text):
        words = text.encode("utf-8", "replace").split()
    else:
        words = [word.encode("utf-8", "replace") for word in _WORD.findall(text)]
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def span_digests(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each span of words, from the words' hashes."""
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_BASE, len(words))[:-1], out=sums[1:])
    digests = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(words))[starts]
    return (digests ^ (digests >> np.uint64(32))) * np.uint64(_BASE)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    n = max(len(values) - width + 1, 0)
    best = values[:n].copy()
    for k in range(1, width):
        pick(best, values[k:k + n], out=best)
    return best


def borders(words: np.ndarray, width: int) -> np.ndarray:
    """Words that end a chunk: their gear hash is the lowest of some ``width`` in a row."""
    n = max(len(words) - GEAR_WORDS + 1, 0)
    gear = np.zeros(n, np.uint64)
    for k in range(GEAR_WORDS):
        gear = (gear << np.uint64(64 // GEAR_WORDS)) + words[k:k + n]
    lowest = np.pad(_sliding(gear, width, np.minimum), width - 1)
    return np.flatnonzero(_sliding(lowest, width, np.maximum)[:n] == gear) + GEAR_WORDS - 1 if n >= width else np.zeros(0, int)


def _width(min_words: int) -> int:
    """The widest neighbourhood with which ``min_words`` words always hold a whole chunk."""
    if min_words <= GEAR_WORDS:
        raise ValueError(f"min_words must be over {GEAR_WORDS}")
    return (min_words - GEAR_WORDS + 3) // 4


def chunk_digests(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digests of the chunks between the borders ``ends``, each with the words that its first border comes from."""
    return span_digests(words, ends[:-1] - GEAR_WORDS + 1, ends[1:] + 1)


def _chunk_rows(min_words: int):
    width = _width(min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for start in range(0, len(texts), SLICE):
                found = []
                for text in texts[start:start + SLICE]:
                    words = word_hashes(text.as_py() or "")
                    found.append(np.unique(chunk_digests(words, borders(words, width)))
                                 if len(words) >= min_words else np.zeros(0, np.uint64))
                row = np.repeat(np.arange(start, start + len(found)), [len(x) for x in found])
                yield pa.record_batch({"digest": pa.array(np.concatenate(found).view(np.int64)),
                                       "doc_id": ids.take(pa.array(row))})

    return run


def candidates(words: np.ndarray, shared: np.ndarray, min_words: int) -> np.ndarray:
    """Where stretches of ``min_words`` words start whose whole chunks are all in ``shared``.

    Only chunks whose borders follow from the stretch alone count, as others may
    lie differently in another document with the same stretch.
    """
    width = _width(min_words)
    ends = borders(words, width)
    unknown = np.concatenate([[0], np.cumsum(~np.isin(chunk_digests(words, ends).view(np.int64), shared))])
    starts = np.arange(max(len(words) - min_words + 1, 0))
    first = np.searchsorted(ends, starts + GEAR_WORDS + width - 2)
    last = np.searchsorted(ends, starts + min_words - width, side="right") - 1
    return starts[unknown[last] == unknown[first]]


def _stretch_rows(min_words: int):
    """The stretches of each text that the given shared chunks allow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, shared = batch.columns
            for start in range(0, len(texts), SLICE):
                digests, places = [], []
                for i in range(start, min(start + SLICE, len(texts))):
                    words = word_hashes(texts[i].as_py() or "")
                    chosen = candidates(words, shared[i].values.to_numpy(), min_words) if len(words) >= min_words else np.zeros(0, int)
                    places.append(chosen)
                    digests.append(span_digests(words, chosen, chosen + min_words))
                row = np.repeat(np.arange(start, start + len(places)), [len(x) for x in places])
                yield pa.record_batch({"digest": pa.array(np.concatenate(digests).view(np.int64)),
                                       "doc_id": ids.take(pa.array(row)),
                                       "first_word": pa.array(np.concatenate(places).astype(np.int32))})

    return run


def _in_several_documents(rows: DataFrame) -> DataFrame:
    """``rows`` whose digest several documents have, with the smallest id among these.

    A window moves each row once. An aggregate joined back would split the rows
    of a very common passage over tasks, but takes twice the room on disk.
    """
    same = Window.partitionBy("digest")
    return (rows.withColumn("first_doc_id", F.min("doc_id").over(same)).withColumn("last_doc_id", F.max("doc_id").over(same))
            .where("first_doc_id <> last_doc_id").drop("last_doc_id"))


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Every place of a passage that stands in several documents.

    Columns: doc_id, first_word and n_words (its place among the document's
    words), first_doc_id (the smallest id among documents with the passage) and
    is_first (the place belongs to the document that keeps it).

    Every ``min_words`` words in a row of a passage stand so in first_doc_id.
    Where the first document changes, a new passage starts, so passages can
    overlap. A document without repeats has no row. Repeats within one document
    do not count. Null and empty texts have no words. Rows without doc_id are
    left alone, and rows that share a doc_id count as one document.
    """
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    shared = (_in_several_documents(map_batches(texts, _chunk_rows(min_words), "digest long, doc_id long"))
              .groupBy("doc_id").agg(F.collect_list("digest").alias("chunks")))
    stretches = map_batches(texts.join(shared, "doc_id").select("doc_id", "text", "chunks"),
                            _stretch_rows(min_words), "digest long, doc_id long, first_word int")
    # Stretches of one passage start at neighbouring words: first_word minus
    # the place in the order is the same for all.
    order = Window.partitionBy("doc_id", "first_doc_id").orderBy("first_word")
    return (_in_several_documents(stretches)
            .withColumn("run", F.col("first_word") - F.dense_rank().over(order))
            .groupBy("doc_id", "first_doc_id", "run")
            .agg(F.min("first_word").alias("first_word"),
                 (F.max("first_word") - F.min("first_word") + min_words).cast("long").alias("n_words"))
            .select("doc_id", "first_word", "n_words", "first_doc_id", F.expr("doc_id = first_doc_id").alias("is_first")))


def without_words(text: str, spans: list[dict]) -> str:
    """``text`` without the given word ranges, which may overlap, and the white space after them."""
    starts = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for span in sorted(spans, key=lambda s: s["first_word"]):
        kept.append(text[at:starts[span["first_word"]]])
        at = max(at, starts[span["first_word"] + span["n_words"]])
    return "".join(kept) + text[at:]


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([text.as_py() if not span.is_valid else without_words(text.as_py(), span.as_py())
                     for text, span in zip(texts, spans, strict=True)], pa.string())


def drop_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first that has it.

    Every row stays, with the same columns; a text that is one repeat becomes
    empty.
    """
    places = (repeated_passages(docs, text, doc_id, min_words).where("not is_first")
              .groupBy(F.col("doc_id").alias("_id"))
              .agg(F.collect_list(F.struct("first_word", "n_words")).alias("_spans")))
    return (docs.join(places, F.col(doc_id) == F.col("_id"), "left")
            .withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(column_function(_cut, "string")(text, "_spans")))
            .select(*docs.columns))
