"""Importance resampling against a plain version, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from encore.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [None, "", "\n\n \n", "One", "a\nb\n\nc d\n", "ÄÖ ß-漢字 İ\r\n🙂 x_y 0z", "same line\n" * 40, "w" * 5000 + " end"]


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def plain(rows, target, percent):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in (dict(rows).values(), target))
    n_s, n_t = sum(s.values()), sum(t.values())
    result = {}
    for doc_id, text in rows:
        n_words, buckets = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (n_s + 10_000) / ((s[b] + 1) * (n_t + 10_000))))
                     for b in buckets)
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        result[doc_id] = [n_words, len(buckets), weight, score, None]
    drawable = sorted((-row[3], doc_id) for doc_id, row in result.items() if row[0] >= 20)
    for rank, (_, doc_id) in enumerate(drawable[:percent * len(drawable) // 100], 1):
        result[doc_id][4] = rank
    return result


def corpus(rng):
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(60)]
    lines = [rng.choice([" ", ", ", "-"]).join(rng.choices(vocabulary, k=rng.randint(0, 9))) for _ in range(50)]
    return ["\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(150)]


def test_draw_matches_plain_version(spark, monkeypatch):
    monkeypatch.setattr(importance, "SLICE_BYTES", 2000)
    rng = random.Random(5)
    rows = list(enumerate(corpus(rng) + ODD))
    target = corpus(rng)[:10] + [None, ""]
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in rows], "doc_id long, text string, rank int, w int")
    found = importance.resample(docs.repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), 25)
    assert {r[0]: list(r[1:]) for r in found.collect()} == plain(rows, target, 25)


def test_empty_tables_and_missing_ids(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(nothing, nothing).count() == 0
    text = "word " * 30
    rows = importance.resample(spark.createDataFrame([(None, text), (1, text), (1, text)], nothing.schema), nothing, 100)
    assert sorted((r.doc_id or 0, r.rank) for r in rows.collect() if r.doc_id) == [(1, 1), (1, 1)]
    assert [r.rank for r in rows.collect() if r.doc_id is None] == [None]
