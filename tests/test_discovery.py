"""Discovery reports against SQL, the equation they promise, or plain code."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from oracle import assert_same

from encore.operators import sittings
from encore.plans.factor_model import initial_model
from encore.plans.streams import SCROBBLE_COUNTS_MERGE_SQL


def test_sittings_of_an_account_without_breaks(spark):
    start = dt.datetime(2026, 3, 2, 23)
    times = [start + dt.timedelta(minutes=30 * i) for i in range(200)]  # breaks as long as allowed
    times += [times[-1] + dt.timedelta(minutes=30, microseconds=1)]
    rows = [(i, 1, i % 3 or None, t) for i, t in enumerate(times)]
    found = sittings.sittings(spark.createDataFrame(rows, "event_id long, user_id long, artist_id long, played_at timestamp"))
    assert sorted((r.n_listens, r.n_artists) for r in found.collect()) == [(1, 1 if 200 % 3 else 0), (200, 2)]
    assert sittings.next_items(spark.createDataFrame(rows[:1], "event_id long, user_id long, artist_id long, played_at timestamp")).count() == 0
