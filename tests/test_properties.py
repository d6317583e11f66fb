"""Properties that must hold for any feed: checked on generated small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from macroseries.operators import interpolate as ip
from macroseries.operators.clean import clean_rows
from macroseries.operators.current import current_values
from macroseries.operators.setops import except_distinct
from macroseries.plans.load import stage_increment
from macroseries.sources.tables import SCHEMAS

D0 = dt.date(2020, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Made-up feed text: valid and broken dates, readable and unreadable values.
dates = st.one_of(st.integers(0, 40).map(lambda d: (D0 + dt.timedelta(days=d)).isoformat()),
                  st.sampled_from(["2020/01/02", "DATE", " 2020-01-03", "2020-02-30"]))
values = st.one_of(st.decimals(-50, 50, places=2).map(str), st.sampled_from([".", "#N/A", "", " 7.50 ", "1,000"]),
                   st.none())
raw_rows = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(["A", "B"]), dates, values),
                    min_size=0, max_size=40)

RAW = "fetch_id bigint, series_id string, line_no int, date string, value string, file_name string, arrived_at timestamp_ntz"


def _raw(spark, rows):
    t0 = dt.datetime(2020, 3, 1)
    data = [(f, s, i, d, v, f"{s}/{f}.csv", t0 + dt.timedelta(hours=f)) for i, (f, s, d, v) in enumerate(rows)]
    return spark.createDataFrame(data, RAW)


def _key(r):
    return (r.series_id, r.date, r.value is None, r.value or 0.0)


@SETTINGS
@given(rows=raw_rows)
def test_loading_twice_equals_loading_once(spark, rows):
    raw = _raw(spark, rows)
    empty = spark.createDataFrame([], SCHEMAS["observations"])
    first = stage_increment(raw, empty)
    history = first.selectExpr("series_id", "date", "value", "CAST(NULL AS DATE) AS vintage_date",
                               "TIMESTAMP_NTZ'2020-03-01 00:00:00' AS loaded_at")
    assert stage_increment(raw, history).count() == 0
    assert sorted(first.collect(), key=_key) == sorted(
        except_distinct(clean_rows(raw.repartition(5)), empty).collect(), key=_key)


@SETTINGS
@given(rows=raw_rows)
def test_staging_is_distinct_and_clean(spark, rows):
    got = stage_increment(_raw(spark, rows), spark.createDataFrame([], SCHEMAS["observations"])).collect()
    assert len(got) == len(set(got))
    assert all(r.date is not None and r.value is not None for r in got)


points = st.lists(st.tuples(st.integers(0, 60), st.integers(-20, 20).filter(lambda v: v != 0)),
                  min_size=1, max_size=12, unique_by=lambda p: p[0])


@SETTINGS
@given(a=points, b=points)
def test_interpolation_keeps_knots_and_isolates_series(spark, a, b):
    def frame(pts, sid):
        return [(sid, D0 + dt.timedelta(days=d), float(v)) for d, v in pts]

    schema = "series_id string, date date, value double"
    both = spark.createDataFrame(frame(a, "A") + frame(b, "B"), schema)
    alone = spark.createDataFrame(frame(a, "A"), schema)
    for method in (ip.interp_linear, ip.interp_knn, ip.interp_spline):
        out = {(r.series_id, r.date): r for r in method(both).collect()}
        for d, v in a:
            r = out[("A", D0 + dt.timedelta(days=d))]
            assert r.is_knot and r.value == v
        span = max(d for d, _ in a) - min(d for d, _ in a) + 1
        assert sum(1 for k in out if k[0] == "A") == span
        solo = {r.date: r.value for r in method(alone).collect()}
        assert all(abs(solo[k[1]] - r.value) < 1e-9 for k, r in out.items() if k[0] == "A")


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0])),
                               st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 3)),
                     min_size=1, max_size=25))
def test_current_value_is_latest_vintage_then_load_then_value(spark, rows):
    data = [("S", D0 + dt.timedelta(days=d), v,
             None if vin is None else D0 + dt.timedelta(days=vin),
             dt.datetime(2020, 1, 1) + dt.timedelta(hours=h)) for d, v, vin, h in rows]
    got = {r.date: r.value for r in current_values(spark.createDataFrame(data, SCHEMAS["observations"])).collect()}
    for day in {d for d, *_ in rows}:
        cands = [r for r in data if r[1] == D0 + dt.timedelta(days=day)]
        best = max(cands, key=lambda r: (r[3] is not None, r[3] or dt.date.min, r[4],
                                         r[2] is not None, r[2] if r[2] is not None else 0.0))
        assert got[best[1]] == best[2]
