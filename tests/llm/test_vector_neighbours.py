"""Near-duplicate vectors against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import vector_neighbours as near

SCHEMA = "vec_id long, embedding array<float>, n_links string, component_id string"


def crowd(seed: int, width: int = 12) -> list:
    """Chains of near vectors, a crowded group, exact copies, loose and unusable vectors."""
    rng = np.random.default_rng(seed)
    loose = rng.normal(size=(120, width))
    chain = loose[0] + np.cumsum(rng.normal(scale=0.15, size=(60, width)), axis=0)
    group = loose[1] + rng.normal(scale=0.02, size=(150, width))
    vectors = [*loose, *chain, *group, *[group[0]] * 20, *(chain[:9] * 1000)]
    vectors = [v.astype(np.float32).tolist() for v in rng.permutation(vectors)]
    odd = [None, [], [0.0] * width, [float("nan")] * width, [1.0, None], [float("inf"), 1.0], [1.0], [3.0, 0.1]]
    return vectors + odd


def all_pairs(vectors: list, least: float) -> dict:
    width = max(len(v or []) for v in vectors)
    rows = np.array([[np.nan] * width if not v or None in v else v + [0.0] * (width - len(v)) for v in vectors])
    rows[~np.isfinite(rows).all(1) | ~rows.any(1)] = np.nan
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= least
    np.fill_diagonal(linked, False)
    component = np.arange(len(rows))
    for _ in rows:
        component = np.minimum(component, np.where(linked, component, len(rows)).min(1))
    return dict(enumerate(zip(linked.sum(1).tolist(), component.tolist(), strict=True)))


@pytest.mark.parametrize("segment", [40, 32_768])
def test_links_match_all_pairs(spark, monkeypatch, segment):
    monkeypatch.setattr(near, "SEGMENT", segment)
    vectors = crowd(segment)
    rows = [(i, v, "x", "y") for i, v in enumerate(vectors)]
    found = near.near_duplicate_vectors(spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(5))
    assert found.count() == len(vectors)
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == all_pairs(vectors, 0.9)


@pytest.mark.parametrize("segment", [200, 1000])
def test_segments_are_joined_by_tiles(monkeypatch, segment):
    monkeypatch.setattr(near, "TILE", 16)
    vectors = [v for v in crowd(6) if v and len(v) == 12 and np.isfinite(v).all() and any(v)]
    rows = pa.table({"place": range(len(vectors)), "node": range(len(vectors)), "copies": [1] * len(vectors),
                     "vector": pa.chunked_array([pa.array(vectors, pa.list_(pa.float32()))])})
    join = near.segment_join(np.eye(12), 0.9, segment)
    if segment > len(vectors):
        found = {node: n for node, n, _ in zip(*join(rows).to_pydict().values(), strict=True)}
        expected = {i: n for i, (n, _) in all_pairs(vectors, 0.9).items() if n}
        assert found == expected
    else:
        parts = [join(part) for part in (rows.slice(0, segment), rows.slice(segment), rows)]
        total = sum(sum(part["n_links"].to_pylist()) for part in parts)
        assert total == sum(n for n, _ in all_pairs(vectors, 0.9).values())


def test_distant_intervals_are_skipped():
    rng = np.random.default_rng(4)
    rows = np.repeat(np.eye(8, dtype=np.float32), 4 * near.TILE, axis=0)
    rows += rng.normal(scale=0.001, size=rows.shape).astype(np.float32)
    compared = []
    near.interval_join(rows, None, 0.4, lambda a, b: compared.append((a.start // near.TILE, b.start // near.TILE)))
    assert sorted(compared) == [(i, j) for i in range(32) for j in range(i, 32) if i // 4 == j // 4]


def test_no_vectors(spark):
    assert near.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    one = near.near_duplicate_vectors(spark.createDataFrame([(5, [1.0, 2.0], "", "")], SCHEMA))
    assert [tuple(r) for r in one.collect()] == [(5, 0, 5)]
