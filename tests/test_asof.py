"""The last row of each request's own key, against plain Python."""

import datetime as dt
import random

import pytest

from tessera.operators.asof import last_within_key


@pytest.mark.parametrize("spans", [1, 16])
def test_last_row_of_a_busy_key(spark, spans):
    rng, start = random.Random(1), dt.datetime(2024, 1, 1)
    at = lambda: start + dt.timedelta(seconds=rng.randrange(100_000))
    # Key 0 holds most rows; key 9 has none.
    rows = [(rng.choice([0] * 8 + [1, 2]), t, i) for i, t in enumerate(sorted({at() for _ in range(500)}))]
    requests = [(i, rng.choice([0, 0, 1, 2, 9]), at()) for i in range(200)] + [(200, None, at()), (201, 0, None)]
    found = last_within_key(spark.createDataFrame(rows, "k long, t timestamp_ntz, v long"),
                            spark.createDataFrame(requests, "id long, k long, at timestamp_ntz"), ["k"], "t", "at", spans)
    got = {r["id"]: r["v"] for r in found.collect()}
    assert got == {i: max(((t, v) for key, t, v in rows if key == k and when and t <= when), default=(None, None))[1]
                   for i, k, when in requests}
