"""Similar names against a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata

import pytest
from encore.plans.prepare import near_artist_names


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def all_pairs(names: set[str]) -> set[tuple[str, str, int]]:
    ordered = sorted(names)
    return {(a, b, edits) for i, a in enumerate(ordered) for b in ordered[i + 1:]
            if 5 * abs(len(a) - len(b)) <= max(len(a), len(b)) and 5 * (edits := edit_distance(a, b)) <= max(len(a), len(b))}


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_similar_artist_names(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    names = {unicodedata.normalize("NFC", r.artist_name).strip().lower()
             for r in spark.read.parquet(f"{data_dir}/artists.parquet").where("artist_name is not null").collect()}
    assert {tuple(r) for r in near_artist_names(spark, data_dir).collect()} == all_pairs(names - {""})
