"""Every stage of the corpus pipeline on odd rows, all made up for the test."""

from __future__ import annotations

import os
import random

import pytest

pytest.importorskip("corpus_pipeline")
import corpus_pipeline as pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_tokens string, component_id string"
SYLLABLES = ["ka", "ro", "mi", "ten", "sul", "ver", "bo", "lan", "dri", "op"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    item, passage = prose(rng, 30), prose(rng, 60)
    clean = {i: prose(rng, 150) for i in range(1, 9)}
    return {**clean, 20: clean[1], 21: f"{prose(rng, 80)} {item} {prose(rng, 80)}", 22: f"{prose(rng, 90)} {passage}",
            23: f"{passage} {prose(rng, 90)}", 24: None, 25: "", 26: "123 ...", 27: "word " * 20_000}, item, passage


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, texts[1]), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [(i, text, "xx", None, None, "a", "b") for i, text in texts[0].items()]
    rows.append((None, prose(random.Random(2), 120), "xx", "s", 1, None, None))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


# Documents that each stage removes; of the others only 23 changes, where its passage is cut.
GONE = {"language": {24, 25, 26}, "near duplicates": {20, 25}, "repeated passages": set(), "benchmark leaks": {21}, "tokens": set()}


@pytest.mark.parametrize("name, stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_stage_on_odd_rows(spark, folder, texts, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {None, *texts[0]} - GONE[name]
    nothing = stage(spark, docs.where("false"), folder)
    assert nothing.columns == kept.columns and nothing.count() == 0
    if name == "tokens":
        assert rows[24].n_tokens == rows[25].n_tokens == 0 and rows[27].n_tokens == len(rows[27].token_ids)
        return
    assert kept.columns == docs.columns
    changed = {i for i, row in rows.items() if i is not None and row.text != texts[0][i]}
    assert changed == ({20, 23, 27} & changed if name == "repeated passages" else set())
    if name == "repeated passages":
        assert texts[2] in rows[22].text and texts[2] not in rows[23].text


def test_whole_pipeline(spark, folder, texts):
    found = {r.doc_id: r for r in pipeline.run(spark, folder).collect()}
    assert set(found) == {None, *range(1, 9), 22, 23, 27}
    assert found[23].n_tokens < found[22].n_tokens
