"""Payload validation, flattening and ingest against DuckDB statements and hand cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from skyfold.plans import collection
from skyfold.schemas import API_PAYLOADS
from skyfold.sources import payloads as P
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("quarantine_payloads", collection.run_quarantine_payloads, P.QUARANTINE_PAYLOADS_SQL),
    ("flatten_observations", collection.run_flatten_observations, P.FLATTEN_OBSERVATIONS_SQL),
    ("explode_forecasts", collection.run_explode_forecasts, P.EXPLODE_FORECASTS_SQL),
    ("ingest_summary", collection.run_ingest_summary, P.INGEST_SUMMARY_SQL),
    ("payload_rejection_summary", collection.run_payload_rejection_summary, P.PAYLOAD_REJECTION_SUMMARY_SQL),
    ("ingest_payloads", collection.run_ingest_payloads, P.INGEST_PAYLOADS_SQL),
    ("load_raw_documents", collection.run_load_raw_documents, collection.LOAD_RAW_DOCUMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, scale, name, run, sql):
    base = data_dir(scale)
    assert_same(run(spark, base), duck(base), sql)


T0 = dt.datetime(2025, 11, 1, 12, 0, 0)


def _payloads(spark, rows):
    return spark.createDataFrame(
        [(pid, ep, 1, "en", T0, status, body) for pid, ep, status, body in rows], API_PAYLOADS)


def _step(**over):
    s = {"dt": 1762000000, "main": {"temp": 1.5, "feels_like": 0.5, "pressure": 1000, "humidity": 66.0},
         "weather": [{"main": "Rain", "description": "light rain"}], "wind": {"speed": 2.0, "deg": 10},
         "clouds": {"all": 5}, "pop": 0.2}
    s.update(over)
    return s


def test_reasons_and_defaults(spark):
    # Made-up response bodies for the test.
    weather_ok = {"name": "Oslo", "dt": 1762000000, "main": {"temp": 1.0, "humidity": 66.0, "pressure": 999.5},
                  "weather": [{"main": "Snow", "description": "snow"}], "visibility": None}
    rows = [
        ("a", "weather", 500, json.dumps(weather_ok)),
        ("b", "weather", 200, None),
        ("c", "weather", 200, '{"name": "Oslo", "main": {'),
        ("d", "weather", 200, json.dumps(dict(weather_ok, weather=[]))),
        ("e", "weather", 200, json.dumps(dict(weather_ok, main=None))),
        ("f", "weather", 200, json.dumps(weather_ok)),
        ("f", "weather", 200, json.dumps(weather_ok)),
        ("g", "forecast", 200, json.dumps({"city": {"name": "Oslo"}, "list": [_step(), _step(main=None)]})),
        ("h", "forecast", 200, json.dumps({"city": {"country": "NO"}, "cnt": 0})),
        ("i", "forecast", 200, json.dumps({"list": [_step(pos=1), {k: v for k, v in _step().items() if k != "pop"}]})),
        ("j", "weather", 200, "[1, 2]"),
    ]
    df = _payloads(spark, rows)
    reasons = {r.payload_id: r.reason for r in P.quarantine_payloads(df).collect()}
    assert reasons == {"a": "http_status", "b": "no_body", "c": "invalid_json", "d": "empty_weather",
                       "e": "null_main", "g": "null_main", "j": "invalid_json"}
    obs = P.flatten_observations(df).collect()
    assert len(obs) == 1
    o = obs[0]
    assert (o.city, o.country, o.humidity, o.pressure, o.clouds, o.visibility) == ("Oslo", "RU", 66, None, 0, None)
    steps = sorted(P.explode_forecasts(df).collect(), key=lambda r: (r.payload_id, r.pos))
    assert [(s.payload_id, s.pos) for s in steps] == [("i", 0), ("i", 1)]
    assert (steps[0].city, steps[0].country, steps[0].pop, steps[1].pop) == ("Kaliningrad", "RU", 0.2, 0.0)
    outcome = {r.payload_id: (r.status, r.documents) for r in P.ingest_outcome(
        P.with_rejection(df), P.explode_forecast_rows(P.with_rejection(df))).collect()}
    assert outcome["h"] == ("landed", 0) and outcome["i"] == ("landed", 2) and outcome["f"] == ("landed", 1)
    assert outcome["a"] == ("rejected", 0)


def test_ingest_is_idempotent(spark, tmp_path):
    df = spark.read.schema(API_PAYLOADS).parquet(f"{data_dir('sf0.001')}/api_payloads.parquet")
    land, quarantine = str(tmp_path / "landing"), str(tmp_path / "quarantine")
    collection.ingest(spark, df, land, quarantine)
    counts = [spark.read.parquet(f"{land}/{t}").count() for t in ("current_weather", "forecasts")]
    _, again = collection.ingest(spark, df.unionByName(df), land, quarantine)
    assert again == 0
    assert [spark.read.parquet(f"{land}/{t}").count() for t in ("current_weather", "forecasts")] == counts
    assert spark.read.parquet(f"{land}/current_weather").select("_id").distinct().count() == counts[0]


def test_raw_load_first_write_wins(spark, tmp_path):
    from skyfold.schemas import CURRENT_WEATHER
    from skyfold.sources import landing

    def doc(temp):
        return spark.createDataFrame([dict({f.name: None for f in CURRENT_WEATHER.fields}, _id="a", temp=temp,
                                           collected_ts=T0)], CURRENT_WEATHER)

    path = str(tmp_path / "raw")
    first = landing.load_raw(spark, doc(1.0), path, T0)
    second = landing.load_raw(spark, doc(2.0), path, T0 + dt.timedelta(hours=1))
    assert (first["inserted"], second["existing"], second["inserted"], second["skipped"]) == (1, 1, 0, 1)
    rows = spark.read.parquet(path).collect()
    assert len(rows) == 1 and json.loads(rows[0].doc)["temp"] == 1.0 and rows[0].loaded_at == T0
    assert json.loads(rows[0].doc)["collected_ts"] == "2025-11-01 12:00:00.000000"
    assert "created_at" in json.loads(rows[0].doc)


def test_raw_load_selects_its_batch_once(spark, tmp_path):
    """Ids that repeat within the batch, or are stored already, count as skipped."""
    from skyfold.schemas import CURRENT_WEATHER
    from skyfold.sources import landing

    selected = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def select(_id):
        selected.add(1)
        return True

    docs = spark.createDataFrame([dict({f.name: None for f in CURRENT_WEATHER.fields}, _id=i, collected_ts=T0) for i in "aabc"], CURRENT_WEATHER)
    path = str(tmp_path / "raw")
    landing.load_raw(spark, docs.where("_id = 'c'"), path, T0)
    assert landing.load_raw(spark, docs.where(select("_id")), path, T0) == {"existing": 1, "inserted": 2, "skipped": 2}
    assert selected.value == 4


def test_bodies_must_be_one_object_and_times_whole_seconds(spark):
    # Made-up response bodies for the test.
    good = {"name": "Oslo", "dt": 1762000000, "main": {"temp": 1.0}, "weather": [{"main": "Snow"}]}
    text = json.dumps(good)
    bodies = {"newline": "\n" + text, "trailing": text + " junk", "two": text + text, "pair": text + "," + text,
              "list": f"[{text}]", "fraction": json.dumps(dict(good, dt=1762000000.5))}
    p = _payloads(spark, [(name, "weather", 200, body) for name, body in bodies.items()])
    rejected = {r.payload_id: r.reason for r in P.quarantine_payloads(p).collect()}
    assert rejected == dict.fromkeys(["trailing", "two", "pair", "list"], "invalid_json")
    assert {r.payload_id: r.dt for r in P.flatten_observations(p).collect()} == {"newline": 1762000000, "fraction": None}


def test_loads_read_only_stored_rows_of_their_own_time(spark, tmp_path):
    from skyfold.schemas import CURRENT_WEATHER
    from skyfold.sources import landing

    def docs(day, *ids):
        return spark.createDataFrame([dict({f.name: None for f in CURRENT_WEATHER.fields}, _id=i, temp=float(day),
                                           collected_ts=T0 + dt.timedelta(days=day)) for i in ids], CURRENT_WEATHER)

    raw, store = str(tmp_path / "raw"), str(tmp_path / "store")
    # Rows that something else wrote have no collection time, and count as possible repeats of any batch.
    spark.createDataFrame([("x", "{}", T0)], "id string, doc string, loaded_at timestamp").write.parquet(raw)
    for day in range(0, 40, 10):
        batch = docs(day, f"a{day}", f"b{day}", "x")
        assert landing.load_raw(spark, batch, raw, T0 + dt.timedelta(days=day))["inserted"] == 2
        assert landing.append_new_documents(spark, docs(day, f"a{day}", f"b{day}"), store, landing.span_of(batch, "collected_ts")) == 2
    # A late batch is stamped with a later load; its ids are still found.
    assert landing.load_raw(spark, docs(10, "a10", "late"), raw, T0 + dt.timedelta(days=50)) == {
        "existing": 9, "inserted": 1, "skipped": 1}
    again = docs(20, "a20", "b20", "c20")
    span = landing.span_of(again, "collected_ts")
    assert landing.append_new_documents(spark, again, store, span) == 1
    near = landing.stored_near(spark.read.schema(CURRENT_WEATHER).parquet(store), "collected_ts", span)
    assert {r[0] for r in near.select("_id").collect()} == {"a20", "b20", "c20"}
    assert "GreaterThanOrEqual(collected_ts" in near.select("_id")._jdf.queryExecution().executedPlan().toString()  # reaches the files
    assert landing.span_of(again.limit(0), "collected_ts") is None
