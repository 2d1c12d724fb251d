"""The saved dashboards, evaluated at one shared ``as_of``.

The current dashboard has gauges over 5 minutes, percentage panels and two
top-5 tables over 7 minutes, and a map of the newest record per entity over
7 calendar months. The earlier dashboard uses 9 minutes for every panel and
maps every record in range. Non-map panels come back as one result set
``panel, rank, name, value, band``; the map as a feature table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions.time import Span, in_range, instant, minutes, months
from cityflow.operators import aggregates as agg
from cityflow.operators.aggregates import in_window
from cityflow.operators.layers import in_area, latest_counters, latest_parking, latest_stations, latest_traffic
from cityflow.operators.replay import gauge_history, latest_intervals, top_history

PANEL_COLUMNS = ("panel", "rank", "name", "value", "band")


@dataclass(frozen=True)
class PanelRanges:
    """Trailing range per panel kind."""

    gauges: Span = minutes(5)
    percents: Span = minutes(7)
    tables: Span = minutes(7)
    map: Span = months(7)


CURRENT = PanelRanges()
FIRST = PanelRanges(gauges=minutes(9), percents=minutes(9), tables=minutes(9), map=minutes(9))


def _widest(*spans: Span) -> Span:
    return max(spans, key=lambda x: (x.months, x.micros))


def _scoped(records: DataFrame, where: Column | None) -> DataFrame:
    """Apply the dashboard's global filter (an optional predicate shared by every panel)."""
    return records if where is None else records.where(where)


def panels(stations: DataFrame, as_of, ranges: PanelRanges = CURRENT, where: Column | None = None) -> DataFrame:
    """Every non-map panel at ``as_of`` as one result set, from two passes over the records.

    Gauges carry total and band; percentage panels carry mean/100 with a null
    band; the two tables carry up to five ranked rows each. Both gauges and
    both percentage panels come from one conditional aggregate (all ranges
    end at ``as_of``); both tables rank the same per-name sums.
    """
    stations = _scoped(stations, where)
    at = instant(as_of)
    wide = _widest(ranges.gauges, ranges.percents)
    in_gauge = in_range(F.col("timestamp"), at, ranges.gauges)
    in_pct = in_range(F.col("timestamp"), at, ranges.percents)
    singles = in_window(stations, as_of, wide).agg(
        agg.zero_if_null(F.sum(F.when(in_gauge, F.col("empty_slots")))).alias("e_total"),
        agg.zero_if_null(F.sum(F.when(in_gauge, F.col("free_bikes")))).alias("f_total"),
        F.avg(F.when(in_pct, F.col("empty_slots")).cast("double")).alias("e_avg"),
        F.avg(F.when(in_pct, F.col("free_bikes")).cast("double")).alias("f_avg"),
    )
    none_int, none_str = F.lit(None).cast("int"), F.lit(None).cast("string")

    def row(panel: str, value, band):
        return F.struct(
            F.lit(panel).alias("panel"), none_int.alias("rank"), none_str.alias("name"),
            value.cast("double").alias("value"), band.cast("int").alias("band"),
        )

    single_rows = singles.select(
        F.inline(
            F.array(
                row("empty_slots_gauge", F.col("e_total"), agg.gauge_band(F.col("e_total"), agg.EMPTY_SLOTS_STOPS)),
                row("free_bikes_gauge", F.col("f_total"), agg.gauge_band(F.col("f_total"), agg.FREE_BIKES_STOPS)),
                row("empty_slots_percent", agg.percent_of_range(F.col("e_avg")), none_int),
                row("free_bikes_percent", agg.percent_of_range(F.col("f_avg")), none_int),
            )
        )
    )
    sums = agg.sum_by_name(stations, as_of, ranges.tables)
    tables = [
        agg.top_names(sums, column).select(
            F.lit(panel).alias("panel"), "rank", "name", F.col("total").cast("double").alias("value"), none_int.alias("band")
        )
        for column, panel in (("empty_slots", "top_empty_slots"), ("free_bikes", "top_free_bikes"))
    ]
    return single_rows.unionByName(tables[0]).unionByName(tables[1])


# Map layers of the current dashboard, in stacking order: (layer, label, visible by default).
MAP_LAYERS = (
    (1, "Bike Status", True),
    (2, "Traffic Status", True),
    (3, "Bike Traffic Intensity", True),
    (4, "Public Bike Parking", False),
)


def _point(df: DataFrame) -> F.Column:
    return F.array(F.array(F.col("lon"), F.col("lat")))


def map_overlay(
    stations: DataFrame,
    traffic: DataFrame,
    counters: DataFrame,
    parking: DataFrame,
    as_of,
    span: Span = months(7),
    show_hidden: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """The map as one feature table: ``layer, label, entity, timestamp, value, coordinates``.

    Each layer is the newest record per entity in range; points become
    ``[[lon, lat]]`` and segments keep their vertex list. ``where``, the
    global filter, applies to every layer's records before the newest is
    picked; columns a layer lacks are not allowed in it.
    """
    st = latest_stations(in_window(_scoped(stations, where), as_of, span))
    tr = latest_traffic(in_window(_scoped(traffic, where), as_of, span))
    co = latest_counters(in_window(_scoped(counters, where), as_of, span))
    layers = [
        st.select(F.col("id").alias("entity"), "timestamp", F.col("free_bikes").alias("value"), _point(st).alias("coordinates")),
        tr.select(F.col("idtramo").cast("string").alias("entity"), "timestamp", F.col("estado").alias("value"), "coordinates"),
        co.select(F.col("punto_medida").alias("entity"), "timestamp", F.col("intensidad").alias("value"), _point(co).alias("coordinates")),
    ]
    if show_hidden:
        pk = latest_parking(in_window(_scoped(parking, where), as_of, span))
        layers.append(pk.select(F.col("id").alias("entity"), "timestamp", F.col("plazas").alias("value"), _point(pk).alias("coordinates")))
    out = None
    for (layer, label, _visible), df in zip(MAP_LAYERS, layers):
        part = df.select(
            F.lit(layer).alias("layer"), F.lit(label).alias("label"), "entity", "timestamp",
            F.col("value").cast("bigint").alias("value"), "coordinates",
        )
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_in_area(tables: dict[str, DataFrame], as_of, box: tuple[float, float, float, float], ranges: PanelRanges = CURRENT) -> DataFrame:
    """All panels and map features that the records of an area give, as one result set.

    The area filter comes first, so an entity that left the area shows its newest record inside. Map features have their
    layer's label as ``panel`` and their entity as ``name``; panels have no ``timestamp`` and ``coordinates``.
    """
    inside = {feed: in_area(records, *box) for feed, records in tables.items()}
    features = map_overlay(inside["stations"], inside["traffic"], inside["counters"], inside["parking"], as_of, ranges.map)
    shown = panels(inside["stations"], as_of, ranges)
    return features.select(
        F.col("label").alias("panel"), F.lit(None).cast("int").alias("rank"), F.col("entity").alias("name"),
        F.col("value").cast("double").alias("value"), F.lit(None).cast("int").alias("band"), "timestamp", "coordinates",
    ).unionByName(shown, allowMissingColumns=True)


def map_history(
    stations: DataFrame,
    traffic: DataFrame,
    counters: DataFrame,
    parking: DataFrame,
    t0,
    t1,
    step_seconds: float = 180.0,
    span: Span = months(7),
    show_hidden: bool = False,
) -> DataFrame:
    """The map at every map refresh in ``[t0, t1]``, one row per entity state.

    ``shown_from`` and ``shown_until`` are the first and last refresh that show it; the
    columns of :func:`map_overlay` follow.
    """
    def layer(records, key, value, geometry, cols):
        at = latest_intervals(records, key, cols, t0, t1, step_seconds, span)
        return at.select("shown_from", "shown_until", F.col(key).cast("string").alias("entity"), "timestamp", F.col(value).alias("value"), geometry)

    point = F.array(F.array(F.col("location.lon"), F.col("location.lat"))).alias("coordinates")
    parts = [
        layer(stations, "id", "free_bikes", point, ["free_bikes", "location"]),
        layer(traffic, "idtramo", "estado", F.col("location.coordinates").alias("coordinates"), ["estado", "location"]),
        layer(counters, "punto_medida", "intensidad", point, ["intensidad", "location"]),
    ]
    if show_hidden:
        parts.append(layer(parking, "id", "plazas", point, ["plazas", "location"]))
    out = None
    for (number, label, _visible), df in zip(MAP_LAYERS, parts):
        part = df.select(
            "shown_from", "shown_until", F.lit(number).alias("layer"), F.lit(label).alias("label"), "entity", "timestamp",
            F.col("value").cast("bigint").alias("value"), "coordinates",
        )
        out = part if out is None else out.unionByName(part)
    return out


HISTORY_STATION_COLUMNS = ("seq", "timestamp", "id", "name", "empty_slots", "free_bikes", "lon", "lat")
HISTORY_TRAFFIC_COLUMNS = ("seq", "timestamp", "idtramo", "denominacion", "estado", "modified", "coordinates")


def history_stations(stations: DataFrame, as_of, span: Span = minutes(9)) -> DataFrame:
    """Every station reading in range, with no reduction per station."""
    return in_window(stations, as_of, span).select(
        *HISTORY_STATION_COLUMNS[:-2], F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat")
    )


def history_traffic(traffic: DataFrame, as_of, span: Span = minutes(9)) -> DataFrame:
    """Every road-segment record in range, with no reduction per segment."""
    return in_window(traffic, as_of, span).select(
        *HISTORY_TRAFFIC_COLUMNS[:-1], F.col("location.coordinates").alias("coordinates")
    )


@dataclass(frozen=True)
class DashboardResult:
    """One evaluation: the non-map panels and the map feature table(s), at one ``as_of``."""

    panels: DataFrame
    maps: dict[str, DataFrame]


def evaluate_first(stations, traffic, as_of, span: Span = minutes(9), where: Column | None = None) -> DashboardResult:
    """The earlier dashboard at ``as_of``: one range for all panels, every record on the map."""
    ranges = PanelRanges(gauges=span, percents=span, tables=span, map=span)
    return DashboardResult(
        panels=panels(stations, as_of, ranges, where),
        maps={
            "stations": history_stations(_scoped(stations, where), as_of, span),
            "traffic": history_traffic(_scoped(traffic, where), as_of, span),
        },
    )


def panel_history(
    spark, stations: DataFrame, t0, t1, step_seconds: float = 300.0, ranges: PanelRanges = CURRENT
) -> DataFrame:
    """Every non-map panel at every refresh instant in ``[t0, t1]``: ``as_of`` plus the panel columns.

    Built from the distributed replays (one pass for gauges and means, one per
    top-5 table), not by evaluating the dashboard once per instant.
    """
    g = gauge_history(spark, stations, t0, t1, step_seconds, ranges.gauges, ranges.percents)
    none_int, none_str = F.lit(None).cast("int"), F.lit(None).cast("string")

    def single(panel: str, value, band):
        return g.select(
            "as_of", F.lit(panel).alias("panel"), none_int.alias("rank"), none_str.alias("name"),
            value.cast("double").alias("value"), band.cast("int").alias("band"),
        )

    parts = [
        single("empty_slots_gauge", F.col("total_empty_slots"), agg.gauge_band(F.col("total_empty_slots"), agg.EMPTY_SLOTS_STOPS)),
        single("free_bikes_gauge", F.col("total_free_bikes"), agg.gauge_band(F.col("total_free_bikes"), agg.FREE_BIKES_STOPS)),
        single("empty_slots_percent", agg.percent_of_range(F.col("avg_empty_slots")), none_int),
        single("free_bikes_percent", agg.percent_of_range(F.col("avg_free_bikes")), none_int),
    ]
    for column, panel in (("empty_slots", "top_empty_slots"), ("free_bikes", "top_free_bikes")):
        top = top_history(stations, t0, t1, column, step_seconds, ranges.tables)
        parts.append(
            top.select("as_of", F.lit(panel).alias("panel"), "rank", "name", F.col("total").cast("double").alias("value"), none_int.alias("band"))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("as_of", *PANEL_COLUMNS)
