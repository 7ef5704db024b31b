"""Shared-folder resolution and input schema checks."""

from __future__ import annotations

from urllib.parse import urlparse

import pytest

from encore.session import new_work_dir, shared_dir
from encore.sources.tables import SCROBBLE_SCHEMA, conform


def test_shared_dir_comes_from_the_session(spark):
    root = urlparse(shared_dir(spark)).path
    assert root
    assert urlparse(spark.sparkContext.getCheckpointDir()).path.startswith(root)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and urlparse(a).path.startswith(root)


def test_conform_casts_compatible_types(spark):
    df = spark.createDataFrame([(1, 2, 3)], "user_id int, artist_id long, scrobbles short")
    out = conform(df, SCROBBLE_SCHEMA)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint"] * 3


def test_conform_names_every_problem(spark):
    df = spark.createDataFrame([("a", 2)], "user_id string, scrobbles long")
    with pytest.raises(ValueError) as err:
        conform(df, SCROBBLE_SCHEMA, "scrobble_counts")
    message = str(err.value)
    assert "scrobble_counts" in message
    assert "user_id is string" in message and "missing column artist_id" in message
