"""Field types inferred from messages, with decimals widened and the declared override."""

from __future__ import annotations

import pytest

from cityflow.sources.inference import infer_fields, read_with_inferred_schema, spark_type
from cityflow.sources.tables import matching_tables, read_pattern, stored_path
from tests.conftest import messages


def test_infer_fields(spark):
    msgs = messages(spark, ['{"a": 1, "b": 2.5, "c": {"d": 1.25}}', '{"a": 2, "b": "x"}', "not json", '{"a": 3}'])
    rows = {r.field: r for r in infer_fields(msgs, "stations").collect()}
    assert rows["a"].type == "BIGINT" and rows["a"].messages == 3
    assert rows["b"].inferred_type == "VARIANT"
    assert rows["c"].type == "OBJECT<d: DOUBLE>"
    assert rows["location"].type.startswith("STRUCT<lon") and rows["location"].messages == 0


def test_read_with_inferred_schema(spark):
    assert spark_type("OBJECT<d: DECIMAL(3,1), e: VOID>") == "STRUCT<d: DOUBLE, e: STRING>"
    msgs = messages(spark, ['{"a": 1, "b": {"c": 2.5}, "s": "x"}', '{"a": 7, "s": "y"}', "cut {"])
    out = read_with_inferred_schema(msgs, "counters").orderBy("seq").collect()
    assert [(r.a, r.s) for r in out[:2]] == [(1, "x"), (7, "y")]
    assert out[0].b.c == 2.5 and out[1].b is None


@pytest.mark.parametrize("written", ['"39.5,-0.4"', "[-0.4, 39.5]", '{"lat": 39.5, "lon": -0.4}'])
def test_declared_points_are_read_as_points(spark, written):
    rows = read_with_inferred_schema(messages(spark, [f'{{"id": "a", "location": {written}}}', '{"id": "b", "location": null}']), "stations").collect()
    assert {r.id: r.location and (r.location.lon, r.location.lat) for r in rows if r.id == "a"} == {"a": (-0.4, 39.5)}


def test_a_pattern_finds_new_tables(spark, scratch):
    """A third table, with a column of its own and another number type, is found without being named."""
    for name, query in (("stations", "1L AS seq, 2 AS n"), ("stations_2", "2L AS seq, 2.5D AS n"), ("stations_new", "3L AS seq, 'x' AS more"), ("other", "4L AS seq, 1 AS n")):
        spark.sql(f"SELECT {query}").write.parquet(stored_path(scratch, name))
    assert matching_tables(spark, scratch, "stations*") == ["stations", "stations_2", "stations_new"]
    rows = read_pattern(spark, scratch, "stations*", "seq bigint, n int").collect()
    assert sorted((r.seq, r.n, r.more) for r in rows) == [(1, 2.0, None), (2, 2.5, None), (3, None, "x")]
    assert read_pattern(spark, scratch, "none*", "seq bigint").count() == 0
