"""Spells, last known values and daily extremes against brute force on small random data, and against their statements."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from skyfold.operators import asof, marts, spells, verification
from skyfold.plans import audits
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

START = 1_760_000_000


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


@pytest.mark.parametrize("seed", range(3))
def test_last_known_value_by_brute_force(spark, seed):
    r = random.Random(seed)
    # Buckets of 10 seconds and chunks of 3 buckets, with gaps of many chunks.
    times = [r.choice((0, 5000)) + r.randrange(200) for _ in range(60)]
    facts = {(r.choice("ab"), t): r.random() for t in times}
    probes = {(r.choice(["a", "b", "c", None]), r.choice((0, 2000, 5000)) + r.randrange(250)) for _ in range(80)}
    got = asof.last_known(spark.createDataFrame(list(probes), "city string, at long"),
                          spark.createDataFrame([(*k, v) for k, v in facts.items()], "city string, at long, value double"),
                          "city", bucket_seconds=10, chunk_buckets=3).collect()
    want = set()
    for city, t in probes:
        earlier = [x for c, x in facts if c == city and x <= t]
        if earlier:
            want.add((city, t, facts[city, max(earlier)]))
    assert {tuple(x) for x in got} == want and len(got) == len(want)


@pytest.mark.parametrize("seed", range(3))
def test_spells_over_several_chunks_by_brute_force(spark, seed):
    r = random.Random(seed)
    rows, want = [], set()
    for city in "abcd":
        t, own = START, []
        condition = "Rain"
        for _ in range(r.randrange(1, 60)):
            t += r.choice((3600, 86400 // 2, 86400 * 5))
            condition = r.choice((condition, condition, condition, "Rain", "rain", "Snow"))
            own.append((city, at(t), condition))
        runs = [list(g) for _, g in groupby(own, key=lambda x: x[2])]
        for i, run in enumerate(runs):
            following = runs[i + 1][0][2] if i + 1 < len(runs) else None
            want.add((city, int(run[0][1].timestamp()), int(run[-1][1].timestamp()), run[0][2], len(run), following))
        rows += own
    rows += [(None, at(START), "Fog"), ("a", None, "Fog"), ("a", at(START + 3600 * 7 + 1), None)]
    history = spark.createDataFrame(rows, "city string, observation_dt timestamp, weather_main string").repartition(3)
    got = spells.condition_spells(history, chunk_days=2).selectExpr(
        "city", "unix_seconds(started_at)", "unix_seconds(ended_at)", "weather_main", "observations", "next_weather_main").collect()
    assert {tuple(x) for x in got} == want and len(got) == len(want)


def test_extremes_take_the_earliest_time_and_keep_one_sided_days(spark):
    from decimal import Decimal

    day = 1_760_054_400  # a midnight in UTC
    observed = spark.createDataFrame(
        [("a", at(day + h * 3600), Decimal(t)) for h, t in ((1, 5), (2, 3), (3, 3), (4, 9), (5, 9))] + [(None, at(day), Decimal(1))],
        "city string, observation_dt timestamp, temp decimal(18,6)")
    forecast = spark.createDataFrame(
        [("a", at(day + 3600), Decimal(4)), ("a", at(day + 7200), Decimal(8)), ("b", at(day), Decimal(1)), ("a", at(day), None)],
        "city string, forecast_timestamp timestamp, temp decimal(18,6)")
    got = {r.city: r for r in marts.city_daily_extremes(observed, forecast).collect()}
    assert set(got) == {"a", "b"}
    a = got["a"]
    assert (a.observed_min_temp, a.observed_max_temp, a.forecast_min_temp, a.forecast_max_temp) == (3, 9, 4, 8)
    assert (a.min_shift_hours, a.max_shift_hours) == (-1.0, -2.0)
    assert got["b"].observed_min_at is None and got["b"].min_shift_hours is None


def test_persistence_by_hand(spark):
    """One forecast of 4 degrees, 6 observed; 10 degrees when it was issued, with a later document of the same time."""
    weather = spark.createDataFrame(
        [("b", "a", START - 90 * 86400, 10.0), ("c", "a", START - 90 * 86400, 50.0), ("d", "a", START + 10800, 6.0)],
        "_id string, city string, dt long, temp double")
    pairs = spark.createDataFrame(
        [("a", START + 10800, START, 6.0, 4.0, 2.0), ("a", START, START, 6.0, 4.0, 2.0), ("b", START + 1, START, 6.0, 4.0, 2.0)],
        "city string, forecast_dt long, collection_dt long, temp_actual double, temp_forecast double, temp_absolute_error double")
    assert [tuple(r) for r in verification.skill_against_persistence(pairs, weather).collect()] == [("a", 3, 1, 2.0, 4.0, 0.5)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, statement", [
    (audits.run_condition_spells, spells.CONDITION_SPELLS_SQL),
    (audits.run_city_daily_extremes, marts.CITY_DAILY_EXTREMES_SQL),
    (audits.run_skill_against_persistence, verification.SKILL_AGAINST_PERSISTENCE_SQL)])
def test_jobs_match_their_statements(spark, scale, job, statement):
    base = data_dir(scale)
    assert assert_same(job(spark, base), duck(base), statement) > 0
