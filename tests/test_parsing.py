"""Integer, blank-as-zero and instant parsing of raw JSON value texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cityflow.functions.parsing import blank_as_zero, has_key, iso_instant, json_object, raw, strict_integer


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_strict_integer(spark):
    cases = {
        "12": 12, " 12 ": 12, "+12": 12, "-3": -3, "007": 7, "12.5": None, "12.0": None, "1_000": None,
        "abc": None, "": None, " ": None, "1e3": None, "99999999999999999999": None, None: None,
    }
    rows = _one_column(spark, list(cases)).select("t", strict_integer(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in rows} == cases


def test_blank_as_zero_only_for_exactly_empty(spark):
    cases = {"": 0, " ": None, "12": 12, None: None, "x": None}
    rows = _one_column(spark, list(cases)).select("t", blank_as_zero(F.col("t")).alias("v")).collect()
    assert {r.t: r.v for r in rows} == cases


def test_iso_instant_requires_seconds_and_zone(spark):
    utc = dt.timezone.utc
    cases = {
        "2026-03-01T00:24:01.329739Z": dt.datetime(2026, 3, 1, 0, 24, 1, 329739, tzinfo=utc),
        "2026-03-01T07:15:19.265+01:00": dt.datetime(2026, 3, 1, 6, 15, 19, 265000, tzinfo=utc),
        "2026-03-01T14:43:43Z": dt.datetime(2026, 3, 1, 14, 43, 43, tzinfo=utc),
        "2026-03-01 14:43:43": None,
        "2026-03-01T14:43Z": None,
        "2026-02-30T10:00:00Z": None,
        "yesterday": None,
        "01/03/2026 10:00": None,
    }
    df = _one_column(spark, list(cases)).select("t", F.unix_micros(iso_instant(F.col("t"))).alias("us"))
    epoch = dt.datetime(1970, 1, 1, tzinfo=utc)
    got = {r.t: (epoch + dt.timedelta(microseconds=r.us) if r.us is not None else None) for r in df.collect()}
    assert got == cases


def test_json_object_tells_missing_from_null(spark):
    df = _one_column(spark, ['{"a": null, "b": 12, "c": "x"}', "[1,2]", '{"a": 1', ""])
    rows = df.select(
        has_key(json_object(F.col("t")), "a").alias("has_a"),
        has_key(json_object(F.col("t")), "z").alias("has_z"),
        raw(json_object(F.col("t")), "b").alias("b"),
        json_object(F.col("t")).isNull().alias("bad"),
    ).collect()
    assert [tuple(r) for r in rows] == [(True, False, "12", False), (False, False, None, True), (False, False, None, True), (False, False, None, True)]


def test_json_object_takes_nothing_around_the_object(spark):
    good = ['{"a": 1}', '  {"a": 1} ', '{"a": {"b": [1, 2.0]}}']
    bad = ['{"a": 1}] junk', '{"a": 1}]', '{"a": 1},{"b": 2}', '{"a": 1},{"own": "x"}]', '{"a": 1} x', "{'a': 1}", "null", "1", "[]", None]
    rows = _one_column(spark, good + bad).select("t", json_object(F.col("t")).isNull().alias("bad")).collect()
    assert {r.t for r in rows if r.bad} == set(bad)


def test_month_ranges_do_not_depend_on_the_session_time_zone(spark):
    from cityflow.functions.time import instant, range_start, Span

    cases = {
        "2026-03-01T12:00:00Z": dt.datetime(2025, 8, 1, 12, 0, tzinfo=dt.timezone.utc),
        "2026-03-31T02:30:00Z": dt.datetime(2025, 8, 31, 2, 30, tzinfo=dt.timezone.utc),
        "2026-09-30T23:59:59Z": dt.datetime(2026, 2, 28, 23, 59, 59, tzinfo=dt.timezone.utc),
    }
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for text, want in cases.items():
                us = spark.range(1).select(F.unix_micros(range_start(instant(text), Span(months=7))).alias("us")).first().us
                got = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)
                assert got == want, (zone, text, got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_malformed_texts_are_rejected(spark):
    """Texts that are nearly right, made up for the test."""
    from pyspark.sql import functions as F

    from cityflow.functions.parsing import iso_instant, json_object, to_double

    texts = ['{"a": 1} xyz', "{'a': 1}", '{"a": 1}, {"a": 2}', "[1]", "725500.5d", "0x1.0p19", "NaN", "2026-03-01T10:00:00Z\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    row = df.select(json_object(F.col("t")).alias("j"), to_double(F.col("t")).alias("d"), iso_instant(F.col("t")).alias("i")).collect()
    assert all(r.j is None and r.d is None and r.i is None for r in row)
    good = spark.createDataFrame([('{"a": 1}', "7.255E5", "2026-03-01T10:00:00Z")], "j string, d string, i string")
    r = good.select(json_object(F.col("j")).alias("j"), to_double(F.col("d")).alias("d"), iso_instant(F.col("i")).alias("i")).first()
    assert r.j == {"a": "1"} and r.d == 725500.0 and r.i is not None
