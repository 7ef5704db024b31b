"""Language identification by unigram piece models.

For each language the model holds a probability for every piece of a fixed
public vocabulary. A word can be cut into pieces in many ways; its probability
is the sum over all of them, which a forward pass computes. The piece
probabilities are learned by expectation-maximisation from labelled texts:
Spark counts the pieces expected in each language, over all segmentations.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.byte_bpe import read_ranks
from encore.llm.texts import column_function, map_batches, share

UNKNOWN = "und"
SAMPLE_ROWS = 1000  # labelled texts to learn from, in each language
ROUNDS = 2
LONGEST = 12  # characters of a piece
SPAN = 24  # longer words are scored in spans of this length
SLICE_CHARS = 4_000_000  # texts scored together, so their distinct words are worked out once
WORDS = 10_000  # worked out at a time
_LETTERS = regex.compile(r"\p{L}+")
_FLOOR = 1e-7  # a character that no piece covers
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 18


def pieces(rank_file: bytes) -> list[str]:
    """The vocabulary's pieces of lower-case letters; a leading space starts a word."""
    found = set()
    for token in read_ranks(rank_file):
        piece = token.decode("utf-8", "ignore")
        if piece.encode() == token and piece.lstrip(" ").isalpha() and piece == piece.lower() and len(piece) <= LONGEST:
            found.add(piece)
    return sorted(found)


def spans(word: str) -> list[str]:
    """A word in stretches of at most SPAN characters, which are cut on their own."""
    return [word[i:i + SPAN] for i in range(0, len(word), SPAN)]


def _codes(words: list[str]) -> np.ndarray:
    """Code points, one row per word, filled up with zeros."""
    width = max(map(len, words), default=1)
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width).astype(np.uint64)


class PieceModel:
    """Piece probabilities: ``weights`` has a row per piece and one for other characters,
    and a column per language."""

    def __init__(self, languages: list[str], vocabulary: list[str], weights: np.ndarray):
        self.languages, self.vocabulary = languages, vocabulary
        self.weights = np.vstack((weights, np.full(len(languages), _FLOOR)))
        hashes = np.zeros(len(vocabulary), np.uint64)
        codes = _codes(vocabulary)
        for k in range(codes.shape[1] if vocabulary else 0):
            hashes = np.where(codes[:, k] > 0, (hashes + codes[:, k]) * _BASE, hashes)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def cuts(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Pieces found in all words at once: (start, end, words, pieces), by start."""
        width = codes.shape[1]
        for i in range(width):
            h = np.zeros(len(codes), np.uint64)
            for j in range(i + 1, min(width, i + LONGEST) + 1):
                h = (h + codes[:, j - 1]) * _BASE
                rows = np.flatnonzero(self.seen[(h >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] & (codes[:, j - 1] > 0))
                slot = np.minimum(np.searchsorted(self.hashes, h[rows]), len(self.hashes) - 1)
                known = self.hashes[slot] == h[rows]
                rows, piece = rows[known], self.order[slot[known]]
                if j == i + 1:
                    other = codes[:, i] > 0
                    other[rows] = False
                    other = np.flatnonzero(other)
                    rows = np.concatenate((rows, other))
                    piece = np.concatenate((piece, np.full(len(other), len(self.weights) - 1)))
                yield i, j, rows, piece

    def forward(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each word's first characters, summed over all ways to cut them:
        (length, word, language)."""
        total = np.zeros((codes.shape[1] + 1, len(codes), len(self.languages)))
        total[0] = 1
        for i, j, rows, piece in self.cuts(codes):
            total[j, rows] += total[i, rows] * self.weights[piece]
        return total

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log of each word's probability in each language."""
        parts = [(part, at) for at, word in enumerate(words) for part in spans(word)]
        stretches, owner = [part for part, _ in parts], [at for _, at in parts]
        lengths = np.fromiter(map(len, stretches), np.int64, len(stretches))
        logs = np.zeros((len(words), len(self.languages)))
        for low in range(0, SPAN, 6):  # words of like length together
            alike = np.flatnonzero((lengths > low) & (lengths <= low + 6))
            for i in range(0, len(alike), WORDS):
                chosen = alike[i:i + WORDS]
                total = self.forward(_codes([stretches[k] for k in chosen.tolist()]))
                found = total[lengths[chosen], np.arange(len(chosen))]
                np.add.at(logs, np.array(owner)[chosen], np.log(np.maximum(found, 1e-300)))
        return logs

    def expected_pieces(self, words: list[str], times: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is expected in the stretches, over all ways to cut them."""
        codes = _codes(words)
        lengths, total = (codes > 0).sum(axis=1), self.forward(codes)[:, :, language]
        every, weights = np.arange(len(words)), self.weights[:, language]
        after = np.zeros_like(total)
        after[lengths, every] = 1
        counts = np.zeros(len(self.weights))
        for i, j, rows, piece in reversed(list(self.cuts(codes))):
            onward = weights[piece] * after[j, rows]
            after[i, rows] += onward
            np.add.at(counts, piece, times[rows] * total[i, rows] * onward / total[lengths[rows], rows])
        return counts[:-1]

    def classify(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and its share of the likelihood, for each text."""
        words: dict[str, int] = {}
        found = [[words.setdefault(w, len(words)) for w in _LETTERS.findall(text.lower())] for text in texts]
        table = self.log_probabilities([f" {word}" for word in words])
        results = []
        for places in found:
            if not places or not self.languages:
                results.append((UNKNOWN, 0.0))
                continue
            logs = table[places].sum(axis=0)
            best = int(np.argmax(logs))
            results.append((self.languages[best], float(1 / np.exp(logs - logs[best]).sum())))
        return results


def _count_pieces(shared: Broadcast):
    """Expected piece counts of a partition's labelled texts, by language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(*batch.columns, strict=True):
                words.setdefault(lang.as_py(), Counter()).update(_LETTERS.findall(text.as_py().lower()))
            for lang, found in words.items():
                parts: Counter = Counter()
                for word, n in found.items():
                    for part in spans(f" {word}"):
                        parts[part] += n
                every, times = list(parts), np.fromiter(parts.values(), np.float64)
                for i in range(0, len(every), WORDS):
                    counts = model.expected_pieces(every[i:i + WORDS], times[i:i + WORDS], model.languages.index(lang))
                    seen = np.flatnonzero(counts)
                    yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()),
                                           "piece": pa.array(seen), "n": pa.array(counts[seen])})

    return run


def learn_languages(labelled: DataFrame, rank_file: bytes, text: str = "text", lang: str = "lang",
                    sample_rows: int = SAMPLE_ROWS, rounds: int = ROUNDS) -> PieceModel:
    """Learn from rows with a text and a language, about ``sample_rows`` in each language.

    The sample is chosen by a hash of the text. What comes back to the driver is
    a count per language and vocabulary piece. Without labelled rows the model
    knows no language.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text <> '' and lang is not null")
    sizes = dict(rows.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return PieceModel([], [], np.zeros((0, 0)))
    share_of = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, sample_rows / sizes[k]))))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share_of[F.col("lang")] * (1 << 20))
    vocabulary = pieces(rank_file)
    model = PieceModel(languages, vocabulary, np.full((len(vocabulary), len(languages)), 1 / len(vocabulary)))
    for _ in range(rounds):
        counts = (map_batches(sample, _count_pieces(share(labelled.sparkSession, model)), "lang string, piece long, n double")
                  .groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect())
        weights = np.full((len(vocabulary), len(languages)), 0.1)
        for row in counts:
            weights[row.piece, languages.index(row.lang)] += row.n
        model = PieceModel(languages, vocabulary, weights / weights.sum(axis=0))
    return model


def add_language(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (replaced if present).

    The score is the predicted language's share of the likelihood, with equal
    priors. A text that is null or has no letter gets 'und' and 0; so does every
    text if the model knows no language.
    """
    shared = share(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        found, part, size = [], [], 0
        for text in texts:
            part.append(text.as_py() or "")
            size += len(part[-1])
            if size > SLICE_CHARS:
                found += shared.value.classify(part)
                part, size = [], 0
        found += shared.value.classify(part)
        return pa.StructArray.from_arrays(
            [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return (docs.withColumn("_language", column_function(predict, "lang string, score double")(F.col(text)))
            .withColumns({"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score")})
            .drop("_language"))
