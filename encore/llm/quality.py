"""Document quality by attention over passages.

A document is a bag of passages. Each passage is encoded by how its characters
follow each other (letters, capitals, digits, punctuation, symbols, space).
Gated attention (Ilse et al., "Attention-based Deep Multiple Instance Learning",
2018) weighs the passages, and the weighted sum is scored by a logistic unit.
Attention and score are learned together from labels of whole documents.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.texts import per_text, share

PASSAGE_CHARS = 500
SAMPLE_ROWS = 6000  # labelled documents to learn from
HIDDEN, EPOCHS, BATCH, RATE = 16, 30, 64, 0.01
KINDS = 8


def _kind(char: str) -> int:
    """0 lower-case or caseless letter, 1 capital, 2 digit, 3 space, 4 line end,
    5 sentence mark, 6 other punctuation, 7 symbol or control character."""
    if char == "\n":
        return 4
    if char in ".,;:!?":
        return 5
    category = unicodedata.category(char)
    return {"Lu": 1, "Lt": 1, "Zs": 3}.get(category, {"L": 0, "M": 0, "N": 2, "P": 6}.get(category[0], 7))


_KINDS = np.array([_kind(chr(i)) for i in range(1 << 16)], np.int64)


def passages(text: str) -> np.ndarray:
    """One row per passage: square roots of the shares of kind pairs, and word shape.

    An empty text is one passage of zeros.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = max(1, round(len(codes) / PASSAGE_CHARS))
    if len(codes) < 2:
        return np.zeros((1, KINDS * KINDS + 2), np.float32)
    kinds = _KINDS[np.minimum(codes, 0xFFFF)]
    at = np.minimum(np.arange(len(codes) - 1) // PASSAGE_CHARS, n - 1)
    counts = np.bincount(at * KINDS * KINDS + kinds[:-1] * KINDS + kinds[1:], minlength=n * KINDS * KINDS)
    counts = counts.reshape(n, -1)[:, :KINDS * KINDS].astype(np.float32)
    size = counts.sum(axis=1, keepdims=True)
    gaps = counts[:, 3::KINDS].sum(axis=1, keepdims=True) + 1
    return np.hstack((np.sqrt(counts / size), np.log(size / gaps) / 5, np.log(size) / 10))


@dataclass
class AttentionModel:
    """Weights of the encoder (w, b), the gated attention (v, u, a) and the score (c, d)."""

    w: np.ndarray
    b: np.ndarray
    v: np.ndarray
    u: np.ndarray
    a: np.ndarray
    c: np.ndarray
    d: np.ndarray

    def forward(self, x: np.ndarray, doc: np.ndarray, n: int) -> tuple:
        """Scores of n documents from their passages ``x``; ``doc`` is each passage's document."""
        h = np.tanh(x @ self.w + self.b)
        t, g = np.tanh(h @ self.v), 1 / (1 + np.exp(-(h @ self.u)))
        e = np.exp(np.clip((t * g) @ self.a, -30, 30))
        weight = e / np.bincount(doc, e, n)[doc]
        z = np.zeros((n, h.shape[1]))
        np.add.at(z, doc, weight[:, None] * h)
        p = 1 / (1 + np.exp(-np.clip(z @ self.c + self.d, -30, 30)))
        return p, z, h, t, g, weight

    def gradient(self, x: np.ndarray, doc: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradient of the mean log loss, in the order of the fields."""
        p, z, h, t, g, weight = self.forward(x, doc, len(y))
        s = (p - y) / len(y)
        dz = s[:, None] * self.c
        along = (dz[doc] * h).sum(axis=1)
        de = weight * (along - np.bincount(doc, weight * along, len(y))[doc])
        dt, dg = de[:, None] * self.a * g * (1 - t * t), de[:, None] * self.a * t * g * (1 - g)
        dh = (weight[:, None] * dz[doc] + dt @ self.v.T + dg @ self.u.T) * (1 - h * h)
        return [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ dg, (t * g).T @ de, z.T @ s, s.sum(keepdims=True)]

    def score(self, text: str) -> float:
        x = passages(text)
        return float(self.forward(x, np.zeros(len(x), np.int64), 1)[0][0])


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Learn from bags of passages by Adam. Without labels every score is 0.5."""
    rng = np.random.default_rng(seed)
    width = KINDS * KINDS + 2
    shapes = [(width, HIDDEN), (HIDDEN,), (HIDDEN, HIDDEN), (HIDDEN, HIDDEN), (HIDDEN,), (HIDDEN,), (1,)]
    model = AttentionModel(*(rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) == 2 else np.zeros(s) for s in shapes))
    model.a += rng.normal(0, 0.1, HIDDEN)
    parts = [getattr(model, f.name) for f in fields(model)]
    mean, square, step = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(bags))
        for i in range(0, len(order), BATCH):
            chosen = order[i:i + BATCH]
            doc = np.repeat(np.arange(len(chosen)), [len(bags[k]) for k in chosen])
            step += 1
            slopes = model.gradient(np.concatenate([bags[k] for k in chosen]), doc, labels[chosen])
            for part, slope, m, s in zip(parts, slopes, mean, square, strict=True):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope * slope - s)
                part -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return model


_BAG = pa.list_(pa.float32())


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AttentionModel:
    """Learn from about ``sample_rows`` documents that ``labels`` (doc_id, label 0 or 1) marks.

    The sample is chosen by a hash of the id; only its encoded passages come to
    the driver. Rows with a null id or label are not used.
    """
    marked = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("double").alias("_label")).dropna()
    chosen = marked.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) <
                          (1 << 20) * min(1.0, sample_rows / max(marked.count(), 1)))
    encode = per_text(lambda t: passages(t).ravel(), "array<float>", _BAG)
    rows = (docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("_id"))  # at most sample_rows small rows
            .select("_id", "_label", encode(F.col(text)).alias("bag")).orderBy("_id").collect())
    bags = [np.array(row.bag, np.float32).reshape(-1, KINDS * KINDS + 2) for row in rows]
    return fit(bags, np.array([row["_label"] for row in rows]))


def add_quality(docs: DataFrame, model: AttentionModel, text: str = "text") -> DataFrame:
    """``docs`` with ``quality_score``, 0 to 1 (replaced if present).

    Higher means that label 1 is likelier. Null and empty texts are scored as
    one passage without content.
    """
    shared: Broadcast = share(docs.sparkSession, model)
    return docs.withColumn("quality_score",
                           per_text(lambda t: shared.value.score(t), "double", pa.float64())(F.col(text)))
