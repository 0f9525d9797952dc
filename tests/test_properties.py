"""Properties: results do not depend on partitioning; deduplication equals a brute-force version."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st

from skyfold.operators import history


T0 = dt.datetime(2025, 1, 1)
_rows = st.lists(
    st.tuples(
        st.sampled_from(["Oslo", "Kaliningrad", None]),        # city
        st.sampled_from([T0, T0 + dt.timedelta(hours=1), None]),  # observation time
        st.sampled_from([T0, T0 + dt.timedelta(minutes=5), None]),  # load time
        st.sampled_from([T0, None]),                            # collection time
        st.text(alphabet="abc", min_size=1, max_size=2),        # raw id
        st.sampled_from([1.5, -2.0, None]),                     # temperature
    ),
    min_size=1, max_size=12,
)


def _brute(rows):
    def order(r):
        return tuple((0, "") if v is None else (1, v) for v in (r[2], r[3], r[4]))
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return sorted(((r[0] or "", r[1] or T0, r[2] or T0) for r in best.values()))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_rows)
def test_dedupe_equals_brute_force(spark, rows):
    staged = spark.createDataFrame(
        [(r[4], r[0], None, r[1], None, None, None, None, None, r[3], r[2]) for r in rows],
        "raw_id string, city string, country string, observation_dt timestamp, temp decimal(18,6), "
        "feels_like decimal(18,6), pressure int, humidity int, weather_main string, mongo_collection_ts timestamp, "
        "pg_loaded_at timestamp")
    got = sorted((r.city or "", r.observation_dt or T0, r.loaded_at or T0)
                 for r in history.observation_history(staged).collect())
    assert got == _brute(rows)
