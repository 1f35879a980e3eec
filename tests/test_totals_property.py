"""Two-level running totals against a plain sequential loop, on random interval counts spanning several days."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plateflow.operators.counts import totals_with_idle_restart

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _random_counts(seed: int):
    rng = random.Random(seed)
    rows = []
    for key in [("S1", "Car"), ("S1", "Bus"), ("S10", "Car")]:
        t = START + dt.timedelta(seconds=5 * rng.randint(0, 2000))
        for _ in range(rng.randint(1, 60)):
            rows.append((key[0], key[1], t, rng.randint(1, 4)))
            # Gaps from 5 s to several hours, including exactly the timeout and just over it.
            step = rng.choice([5, 10, 600, 3600, 3605, 7200, 40_000, 90_000])
            t += dt.timedelta(seconds=step)
    return rows


def _expected(rows, timeout_s):
    out = {}
    for key in {(r[0], r[1]) for r in rows}:
        total, last = 0, None
        for _, _, end, n in sorted(r for r in rows if (r[0], r[1]) == key):
            if last is not None and timeout_s is not None and (end - last).total_seconds() > timeout_s:
                total = 0
            total += n
            last = end
            out[(key[0], key[1], end.replace(tzinfo=None))] = total
    return out


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("timeout_s", [3600, None])
def test_two_level_totals_match_sequential_loop(spark, seed, timeout_s):
    rows = _random_counts(seed)
    counts = spark.createDataFrame(rows, "pts_id string, vehicle_type string, window_end timestamp, total_count long")
    got = {
        (r["pts_id"], r["vehicle_type"], r["window_end"].astimezone(dt.timezone.utc).replace(tzinfo=None)): r["total_count"]
        for r in totals_with_idle_restart(counts, timeout_s).collect()
    }
    assert got == _expected(rows, timeout_s)
