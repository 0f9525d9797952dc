"""Corrected forecasts, reliability of rain chances and repairs of the landing store, by hand and against their statements."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyfold.operators import calibration, landing_repairs, verification
from skyfold.plans import audits, repairs
from skyfold.schemas import CURRENT_WEATHER, FORECASTS, RAW
from skyfold.session import new_run_dir
from skyfold.sources import tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

START = 1_760_054_400  # a midnight in UTC


def at(seconds):
    return dt.datetime.fromtimestamp(seconds, dt.timezone.utc)


def docs(spark, schema, rows):
    return spark.createDataFrame([dict({f.name: None for f in schema.fields}, **r) for r in rows], schema)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, statement", [
    (audits.run_bias_corrected_forecasts, calibration.BIAS_CORRECTED_FORECASTS_SQL),
    (audits.run_precipitation_reliability, calibration.PRECIPITATION_RELIABILITY_SQL),
    (repairs.run_quarantine_invented_documents, landing_repairs.QUARANTINE_INVENTED_DOCUMENTS_SQL),
    (repairs.run_restore_landing_documents, landing_repairs.RESTORE_LANDING_DOCUMENTS_SQL)])
def test_jobs_match_their_statements(spark, scale, job, statement):
    base = data_dir(scale)
    assert assert_same(job(spark, base), duck(base), statement) > 0


@pytest.mark.parametrize("seed", range(2))
def test_known_errors_by_brute_force(spark, seed):
    """Errors over months, learned exactly at the ends of windows too, and forecasts that know their own error."""
    r = random.Random(seed)
    day = 86400
    rows = []
    for n in range(150):
        issued = START + r.randrange(90) * day
        learned = r.choice((None, issued, issued + r.randrange(-40, 40) * day))
        forecast = r.choice((None, 70.0, 1.1, 5.3, 2.0))
        actual = None if learned is None else r.choice((None, 0.2, 3.0))
        rows.append((str(n), r.choice(("a", "b", None)), issued + r.choice((-5, 0, 60, 7200, 10800)), issued, at(issued),
                     None if learned is None else at(learned), forecast, actual,
                     None if forecast is None or actual is None else forecast - actual))
    judged = spark.createDataFrame(rows, "forecast_id string, city string, forecast_dt long, collection_dt long, "
                                         "issued_at timestamp, learned_at timestamp, temp_forecast double, temp_actual double, temp_error double")
    got = {x.forecast_id: x for x in calibration.bias_corrected_forecasts(judged).collect()}
    assert set(got) == {x[0] for x in rows if x[2] > x[3]}
    for name, city, valid, issued, _, _, forecast, _, _ in rows:
        if valid <= issued:
            continue
        past = [x[8] for x in rows if x[0] != name and city is not None and x[1] == city and x[8] is not None and x[6] <= 60
                and (x[2] - x[3]) // 10800 == (valid - issued) // 10800
                and issued - 30 * day <= x[5].timestamp() <= issued]
        one = got[name]
        assert one.pairs == len(past)
        assert one.bias == (pytest.approx(sum(past) / len(past), abs=1e-9) if past else None)
        assert one.temp_corrected == (None if forecast is None else pytest.approx(forecast - (one.bias or 0)))


JUDGED = ("forecast_id string, city string, forecast_dt long, collection_dt long, issued_at timestamp, learned_at timestamp, "
          "temp_forecast double, temp_actual double, temp_error double")


def test_known_errors_are_added_without_a_join(spark, tmp_path):
    """Running totals stand beside the forecasts, which are sent over the network once for them."""
    spark.createDataFrame([], JUDGED).write.parquet(str(tmp_path / "judged"))
    judged = spark.read.schema(JUDGED).parquet(str(tmp_path / "judged"))
    plan = calibration.bias_corrected_forecasts(judged)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and "Window" in plan


def test_forecasts_that_come_twice_and_those_without_a_city(spark):
    """Copies know each other's errors but not their own; to the microsecond, an error counts for the whole window."""
    month, late = 30 * 86400, dt.timedelta(microseconds=1)

    def row(name, city, issued, learned, error):
        return (name, city, int(issued.timestamp()) + 3600, int(issued.timestamp()), issued, learned, 5.0, None if error is None else 5.0 - error, error)

    first = row("first", "a", at(START), at(START), 2.0)
    rows = [first, first, row("last", "a", at(START + month), None, None), row("late", "a", at(START + month) + late, None, None),
            row("early", "a", at(START) - late, None, None), row("none", None, at(START), at(START), 2.0), row("alone", "b", at(START), at(START), 2.0)]
    got = calibration.bias_corrected_forecasts(spark.createDataFrame(rows, JUDGED)).collect()
    assert sorted((x.forecast_id, x.pairs, x.bias, x.temp_corrected) for x in got) == [
        ("alone", 0, None, 5.0), ("early", 0, None, 5.0), ("first", 1, 2.0, 3.0), ("first", 1, 2.0, 3.0), ("last", 2, 2.0, 3.0),
        ("late", 0, None, 5.0), ("none", 0, None, 5.0)]


def test_faultless_past_changes_nothing(spark):
    rows = [(str(n), "a", START + n * 3600 + 60, START + n * 3600, at(START + n * 3600), at(START + n * 3600 + 60), 0.1 * n, 0.1 * n, 0.0)
            for n in range(40)]
    judged = spark.createDataFrame(rows, "forecast_id string, city string, forecast_dt long, collection_dt long, "
                                         "issued_at timestamp, learned_at timestamp, temp_forecast double, temp_actual double, temp_error double")
    got = calibration.bias_corrected_forecasts(judged).collect()
    assert len(got) == 40 and all(x.temp_corrected == x.temp_forecast for x in got) and max(x.pairs for x in got) == 39


def test_rain_chances_by_hand(spark):
    forecasts = docs(spark, FORECASTS, [
        {"_id": str(n), "city": city, "forecast_dt": START + 10800, "collection_dt": at(START), "pop": pop}
        for n, (city, pop) in enumerate([("kaliningrad", 0.3), ("a", 0.3), ("a", 1.0), ("a", 1.5), ("a", None), (None, 0.3), ("dry", 0.3)])])
    weather = docs(spark, CURRENT_WEATHER, [
        {"_id": "1", "city": "Kaliningrad", "dt": START + 10800, "weather_main": "Clear"},
        {"_id": "2", "city": "КАЛИНИНГРАД", "dt": START + 21599, "weather_main": "Rain"},
        {"_id": "3", "city": "a", "dt": START + 21599, "weather_main": "rain"},
        {"_id": "4", "city": "a", "dt": START + 21600, "weather_main": "Rain"},
        {"_id": "5", "city": "dry", "dt": START + 10800}])
    got = sorted(tuple(x) for x in calibration.precipitation_reliability(forecasts, weather.union(weather)).collect())
    assert got == [(3, 3, 2, pytest.approx(0.3), 0.5, pytest.approx((0.49 + 0.09) / 2)), (3, 10, 1, 1.0, 0.0, 1.0)]


def test_invented_documents_are_set_apart(spark):
    """Documents made up for the test: the marks count only together."""
    target = new_run_dir(spark, "clean")
    base = data_dir("odd")
    repairs.run_quarantine_invented_documents(spark, base, target)
    apart = tables.read_table(spark, f"{target}/invented_documents", FORECASTS)
    kept = sum(tables.read_table(spark, f"{target}/{t}", s).count() for t, s in (("current_weather", CURRENT_WEATHER), ("forecasts", FORECASTS)))
    given = sum(spark.read.parquet(f"{base}/{t}.parquet").count() for t in ("current_weather", "forecasts"))
    assert kept + apart.count() == given

    second = dt.timedelta(microseconds=999_999)
    marked = landing_repairs.mark_invented(docs(spark, FORECASTS, [
        {"_id": name, "forecast_dt": START + hours * 3600, "collection_dt": at(START) + second, "weather_description": text}
        for name, hours, text in (("yes", 0, "ясно"), ("last", 48, "снег"), ("late", 51, "снег"), ("odd", 4, "снег"),
                                  ("before", -3, "снег"), ("other", 3, "Снег"), ("null", 3, None))]), "forecasts")
    assert {x._id for x in marked.where("invented").collect()} == {"yes", "last"}


def test_restoring_twice_and_unfit_documents(spark):
    """Documents made up for the test, some of them damaged on purpose."""
    target = new_run_dir(spark, "landing")
    tables.replace_table(spark, docs(spark, CURRENT_WEATHER, [{"_id": "here", "city": "kept"}]), f"{target}/current_weather")
    raw = spark.createDataFrame([
        ("here", '{"city": "other", "collected_ts": 5}', at(START)),
        ("good", '{"city": " kaliningrad ", "dt": "2025-10-10T01:00:00.9+01:00", "collected_ts": "1760054400", "pressure": 66.0, '
                 '"humidity": "66.5", "temp": "1.5", "wind_speed": "NaN", "clouds": true, "weather_main": "Rain", "pop": 1, '
                 '"weather_description": "flat", "weather": [{"main": "Snow"}]}', at(START)),
        ("good", '{"collected_ts": 7}', at(START + 1)),
        ("list", '[{"collected_ts": 5}]', at(START)),
        ("two", '{"collected_ts": 5} {}', at(START)),
        ("cut", '{"collected_ts": 5', at(START)),
        ("late", '{"collected_ts": "soon"}', at(START))], RAW)
    restored = repairs.restore_landing(spark, {"current_weather": raw}, target).collect()
    assert len(restored) == 1
    one = restored[0]
    assert (one._id, one.city, one.event_dt, one.pressure, one.humidity, one.temp) == ("good", " kaliningrad ", START, 66, None, 1.5)
    assert (one.wind_speed, one.clouds, one.pop, one.weather_main, one.weather_description) == (None, None, None, "Snow", "flat")
    aside = spark.read.parquet(tables.located(spark, f"{target}/unrestorable_documents"))
    assert {(x._id, x.reason) for x in aside.collect()} == {
        ("list", "no_object"), ("two", "no_object"), ("cut", "no_object"), ("late", "no_collection_time")}
    assert repairs.restore_landing(spark, {"current_weather": raw}, target).count() == 0
    landed = tables.read_table(spark, f"{target}/current_weather", CURRENT_WEATHER)
    assert {(x._id, x.city) for x in landed.collect()} == {("here", "kept"), ("good", " kaliningrad ")}
    assert landed.where(F.col("_id") == "good").first().collected_ts is not None
