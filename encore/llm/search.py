"""Exact top-k search by BM25, also for queries as long as whole documents.

Documents are searched in shards, one per batch of rows that a task reads. A
shard's inverted index holds the terms of the queries, with each posting's
score. A query adds up the postings of its rare terms. Common terms have the long
posting lists, so the shard also holds them as a matrix of terms and documents:
one product in single precision gives what they add to every document, for many
queries at a time. These estimates lie within a known margin of the scores. The
documents are cut into blocks, visited from the highest estimate down until a
block's best is below the k-th best score, and only documents that may still
reach the list are scored in full. Scores use document counts and lengths of the
whole table, so the shards' top k merge into the exact top k.

Queries go to the executors in blocks of bounded size; each block is one pass.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.texts import map_batches, share
from encore.session import checkpointed

TOP = 10
K1, B = 1.2, 0.75
BLOCK_WORDS = 4_000_000  # distinct words of all queries in one pass
COMMON = 0.1  # share of the documents that hold a common term
BLOCK_DOCS = 64  # documents that are visited together
FIRST_BLOCKS = 16  # blocks of the first visit; each later one takes twice as many
AT_ONCE = 256  # queries whose common terms are estimated at a time
_TERM = re.compile(r"[^\W_]+")
_NONE = np.iinfo(np.int64).max


def terms_of(text: str) -> list[str]:
    """Lower-cased runs of letters and digits."""
    return _TERM.findall(text.lower())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents by term; the empty term has the number of all words."""
    for batch in batches:
        counts: Counter = Counter()
        for text in batch.column(0):
            terms = terms_of(text.as_py() or "")
            counts.update(set(terms))
            counts[""] += len(terms)
        yield pa.record_batch({"term": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})


def document_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(term, n): documents that hold each term. The empty term has the number of words of all texts."""
    return map_batches(docs.select(text), _count_terms, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(i.as_py(), term) for i, text in zip(*batch.columns, strict=True)
                for term in set(terms_of(text.as_py() or ""))]
        ids, terms = zip(*rows, strict=True) if rows else ((), ())
        yield pa.record_batch({"query_id": pa.array(ids, pa.int64()), "term": pa.array(terms, pa.string())})


def query_terms(queries: DataFrame, counts: DataFrame, query_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Turns texts into queries: (query_id, term, n), with every distinct term that a document has."""
    return (map_batches(queries.select(F.col(query_id).cast("long"), text), _query_terms, "query_id long, term string")
            .distinct().join(counts.where("term <> ''"), "term").select("query_id", "term", "n"))


class Shard:
    """Inverted index of some documents.

    Terms are numbers, the rarest first; those from ``common`` on are common.
    ``rarity`` has the weight of each. Scores are always added in the order of
    the numbers, so equal documents score the same in every shard.
    """

    def __init__(self, texts: list[str], numbers: dict[str, int], rarity: np.ndarray, common: int, mean_length: float):
        term, tf, sizes, lengths = array("i"), array("i"), [], []
        for text in texts:
            words = terms_of(text)
            times = Counter(words)
            term.extend(map(numbers.get, times, repeat(-1)))
            tf.extend(times.values())
            sizes.append(len(times))
            lengths.append(len(words))
        known = np.array(term, np.int32) >= 0
        terms, times = np.array(term, np.int32)[known], np.array(tf, np.float64)[known]
        norm = K1 * (1 - B + B * np.array(lengths, np.float64) / mean_length)
        docs = np.repeat(np.arange(len(texts)), sizes)[known]
        self.fill(len(texts), terms, docs, rarity[terms] * times * (K1 + 1) / (times + norm[docs]), len(rarity), common)

    def fill(self, n_docs: int, terms: np.ndarray, docs: np.ndarray, scores: np.ndarray, n_terms: int, common: int) -> None:
        """Index postings, given as one (term, document, score) each."""
        self.n_docs, self.common = n_docs, common
        order = np.argsort(terms, kind="stable")
        self.docs, self.scores = docs[order], scores[order]
        self.first = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=n_terms))))
        self.rows = np.zeros((n_terms - common, n_docs))  # common terms: a score for every document
        often = terms >= common
        self.rows[terms[often] - common, docs[often]] = scores[often]
        self.rough = self.rows.astype(np.float32)
        # A sum of m positive numbers is off by at most m roundings.
        self.margin = 1 + 2 * (len(self.rows) + 2) * float(np.finfo(np.float32).eps)

    def estimates(self, queries: list[np.ndarray]) -> np.ndarray:
        """What the common terms of each query add to every document, within ``margin``."""
        asked = np.zeros((len(queries), len(self.rows)), np.float32)
        for row, terms in zip(asked, queries, strict=True):
            row[terms[np.searchsorted(terms, self.common):] - self.common] = 1
        return asked @ self.rough

    def top_documents(self, terms: np.ndarray, k: int, least: float = 0.0,
                      estimate: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents and their scores: all that are among the k best, and no score below ``least``.

        ``terms`` are in ascending order, and ``estimate`` is their row of ``estimates``, if known.
        Documents that tie with the k-th are all returned.
        """
        split = np.searchsorted(terms, self.common)
        total = self.add_rare(terms[:split])
        bound = (total + (self.estimates([terms])[0] if estimate is None else estimate)) * self.margin
        best = np.maximum.reduceat(bound, np.arange(0, self.n_docs, BLOCK_DOCS))
        order, found, scores = np.argsort(-best), np.zeros(0, np.int64), np.zeros(0)
        at, more = 0, FIRST_BLOCKS
        while at < len(order) and best[order[at]] >= least:
            docs = (order[at:at + more, None] * BLOCK_DOCS + np.arange(BLOCK_DOCS)).ravel()
            docs = docs[docs < self.n_docs]
            if len(docs) > k:  # k documents score at least this
                least = max(least, np.partition(bound[docs], -k)[-k] / self.margin ** 2)
            docs = docs[bound[docs] >= least]
            found = np.concatenate((found, docs))
            scores = np.concatenate((scores, self.add_common(docs, total, terms[split:] - self.common)))
            if len(scores) > k:
                least = max(least, np.partition(scores, -k)[-k])
            at, more = at + more, 2 * more
        kept = (scores > 0) & (scores >= least)
        return found[kept], scores[kept]

    def add_rare(self, terms: np.ndarray) -> np.ndarray:
        """What rare terms add to every document."""
        first, sizes = self.first[terms], self.first[terms + 1] - self.first[terms]
        ends = np.cumsum(sizes)
        if not len(ends) or not ends[-1]:
            return np.zeros(self.n_docs)
        postings = np.repeat(first - ends + sizes, sizes) + np.arange(ends[-1])
        return np.bincount(self.docs[postings], self.scores[postings], self.n_docs)

    def add_common(self, docs: np.ndarray, total: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Full scores of ``docs``: ``total`` and what the common terms ``rest`` add, one after the other."""
        return np.cumsum(np.vstack((total[docs], self.rows[rest[:, None], docs])), axis=0)[-1]


def _search_shards(block: Broadcast, n_docs: int, mean_length: float, k: int):
    """The k best documents of each query among those that a task reads."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, ends, terms, numbers, counts = block.value
        rarity = np.log(1 + (n_docs - counts + 0.5) / (counts + 0.5))
        common = int(np.searchsorted(counts, COMMON * n_docs))
        asked = np.split(terms, ends[:-1])
        best, score = np.full((len(queries), k), _NONE), np.zeros((len(queries), k))
        for batch in batches:
            rows = [(i.as_py(), text.as_py() or "") for i, text in zip(*batch.columns, strict=True) if i.is_valid]
            if not rows:
                continue
            ids = np.array([i for i, _ in rows], np.int64)
            shard = Shard([text for _, text in rows], numbers, rarity, common, mean_length)
            for query in range(len(queries)):
                if query % AT_ONCE == 0:
                    estimates = shard.estimates(asked[query:query + AT_ONCE])
                docs, scores = shard.top_documents(asked[query], k, score[query, -1], estimates[query % AT_ONCE])
                if len(docs):
                    docs, scores = np.concatenate((best[query], ids[docs])), np.concatenate((score[query], scores))
                    order = np.lexsort((docs, -scores))[:k]
                    best[query], score[query] = docs[order], scores[order]
        query, place = np.nonzero(score)
        yield pa.record_batch({"query_id": pa.array(queries[query]), "doc_id": pa.array(best[query, place]),
                               "score": pa.array(score[query, place])})

    return run


def _query_block(queries: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, int], np.ndarray]:
    """Queries as numbers: ids, where each one's terms end, the terms; number and document count of each term."""
    rows = queries.toArrow().combine_chunks()
    term = rows["term"].combine_chunks().dictionary_encode() if len(rows) else pa.array([], pa.string()).dictionary_encode()
    code, words = term.indices.to_numpy(), term.dictionary.to_pylist()
    counts = np.zeros(len(words), np.int64)
    counts[code] = rows["n"].to_numpy()
    order = np.array(sorted(range(len(words)), key=lambda i: (counts[i], words[i])), np.int64)
    number = np.empty(len(words), np.int32)
    number[order] = np.arange(len(words))
    ids, terms = rows["query_id"].to_numpy(), number[code]
    by_query = np.lexsort((terms, ids))
    found, sizes = np.unique(ids, return_counts=True)
    return found, np.cumsum(sizes), terms[by_query], {words[i]: n for n, i in enumerate(order.tolist())}, counts[order]


def search(docs: DataFrame, queries: DataFrame, n_docs: int, n_words: int, k: int = TOP, text: str = "text",
           doc_id: str = "doc_id", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The exact top ``k`` documents of every query: (query_id, rank, doc_id, score).

    ``queries`` has a row (query_id, term, n) per query and term, n being the
    number of documents with the term. Equal scores go to the smaller doc_id.
    Documents without any term of a query are not in its list; null and empty
    texts and rows without doc_id are in none.
    """
    queries = checkpointed(queries.where("query_id is not null"))
    n_blocks = 1 + queries.count() // block_words
    rows = docs.select(F.col(doc_id).cast("long"), text)
    found = None
    for number in range(n_blocks):
        block = share(docs.sparkSession, _query_block(queries.where(F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)) == number)))
        part = map_batches(rows, _search_shards(block, n_docs, max(n_words / max(n_docs, 1), 1e-9), k),
                           "query_id long, doc_id long, score double")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def more_like_these(docs: DataFrame, queries: DataFrame, k: int = TOP, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """``search`` with documents as queries, each asking for all its words.

    A query document is searched for like any other, so it mostly leads its own
    list. One without words gets no list.
    """
    counts = checkpointed(document_counts(docs, text))
    n_docs = docs.count()
    n_words = counts.where("term = ''").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return search(docs, query_terms(queries, counts, doc_id, text), n_docs, n_words, k, text, doc_id)
