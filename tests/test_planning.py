"""Trips, congestion, forecasts, misread plates and expired plates against direct versions on made-up sightings."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from pathlib import Path
from statistics import median

import pytest

from plateflow.operators import plates
from plateflow.plans import history
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows

START = dt.datetime(2024, 1, 1, 22)
SCHEMA = "topic string, topic_partition int, msg_offset long, pts_id string, plate_number string, speed double, event_time timestamp"


@pytest.fixture(scope="module")
def sightings():
    """(sensor, plate, speed, time): some plates are seen all the time, some once; several are one character apart."""
    pick = random.Random(3)
    names = ["AB12", "AB1", "B12", "AB123", "XB12", "АB12", "", "Ü", "A", "Z" * 64, "Z" * 65, "Z" * 66, "Z" * 40 + "Y" + "Z" * 25, "Z" * 300, "Z" * 150 + "A" + "Z" * 149]
    names += [f"{pick.choice('AB')}{n}" for n in range(40)]
    rows = []
    for _ in range(1500):
        plate = names[min(int(pick.expovariate(0.15)), len(names) - 1)]
        seconds = pick.randrange(5) * 9000 + pick.randrange(5000)
        rows.append((f"S{pick.randrange(4)}", plate, pick.choice([0.0, 12.3, 20.5, 60.0, 61.1, 100.0]), START + dt.timedelta(seconds=seconds)))
    rows += [(f"S{i % 2}", name, 1.0, START + dt.timedelta(seconds=300 * i)) for i, name in enumerate(["Z" * 67, "Z" * 63 + "Ö", "Q" + "Z" * 299, "AB12X", "BA12"])]
    return rows


@pytest.fixture(scope="module")
def frame(spark, sightings):
    return spark.createDataFrame([("t", 0, i, *row) for i, row in enumerate(sightings)], SCHEMA).repartition(8)


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_misread_plates(frame, sightings):
    times = defaultdict(list)
    for at, (sensor, plate, _, time) in enumerate(sightings):
        times[plate].append((time, at, sensor))
    del times[""]
    want = []
    for plate, [(time, at, sensor), *more] in times.items():
        near = [] if more else [
            (min(abs((other - time).total_seconds()) for other, *_ in seen), -len(seen), name.encode(), name)
            for name, seen in times.items() if len(seen) > 1 and one_apart(plate, name)
        ]
        if near and min(near)[0] <= 600:
            apart, fewer, _, name = min(near)
            want.append(("t", 0, at, sensor, plate, time, name, apart, -fewer))
    assert {len(row[4]) for row in want} & {67, 64, 300} and len(want) > 3
    assert_same_rows(spark_rows(plates.misread_plates(plates.plate_times(frame)))[1], want)


def test_misread_plates_are_not_looked_up_in_one_machines_memory(frame, capsys):
    plates.misread_plates(plates.plate_times(frame)).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_expired_plates(spark, tmp_path):
    base, target = data_dir("odd"), str(tmp_path / "kept")

    def stored():
        return [spark_rows(spark.read.parquet(f"{target}/{name}"))[1] for name in ("sighting_history", "plate_alerts")]

    first = history.expire_old_plates(spark, base, "2026-04-24 00:00:00", target).collect()
    given = spark.read.parquet(f"{base}/sighting_history.parquet")
    cutoff, second_cutoff = dt.datetime(2026, 4, 24), dt.datetime(2026, 4, 27)
    others = [c for c in given.columns if c != "plate_number"]
    assert Counter(tuple(row[c] for c in others) for row in first) == Counter(tuple(row[c] for c in others) for row in given.collect())
    assert all(row.expired == (row.event_time < cutoff) for row in first)

    before = stored()
    history.expire_old_plates(spark, base, "2026-04-24 00:00:00", target)
    for left, right in zip(before, stored(), strict=True):
        assert_same_rows(left, right)

    later = history.expire_old_plates(spark, base, target=target).collect()
    assert {row.plate_number for row in first if row.expired} < {row.plate_number for row in later if row.expired}
    assert all(row.expired == (row.event_time < second_cutoff) for row in later)
    assert spark.read.parquet(f"{target}/plate_alerts").where("recorddate < '2026-04-27'").isEmpty()

    def per_day(rows):
        return sorted(Counter((row.event_time.date(), row.plate_number) for row in rows).values())

    assert per_day(later) == per_day(given.collect())
    names = {row.plate_number for row in later if row.expired}
    assert len({(row.event_time.date(), row.plate_number) for row in later if row.expired}) == len(names)
    old = {row.plate_number for row in given.collect() if row.event_time < second_cutoff} - {row.plate_number for row in given.collect() if row.event_time >= second_cutoff}
    files = b"".join(path.read_bytes() for path in Path(target, "sighting_history").rglob("*.parquet"))
    assert not any(plate.encode() in files for plate in old if len(plate) > 6)
