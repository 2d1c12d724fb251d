"""Map layers: the newest record per entity, with the layer's styling values.

Each layer keeps, per entity, the newest record stamped in the map's trailing
range (see :func:`cityflow.operators.latest.latest_per_key`) and flattens the
geometry for display: points as ``lon``/``lat``, segments as their vertex list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.functions.geo import line_touches_box
from cityflow.functions.time import Span
from cityflow.operators.aggregates import in_window
from cityflow.operators.latest import latest_per_key

STATION_LAYER_COLUMNS = ("id", "seq", "timestamp", "name", "empty_slots", "free_bikes", "lon", "lat")
TRAFFIC_LAYER_COLUMNS = ("idtramo", "seq", "timestamp", "denominacion", "estado", "modified", "coordinates")
COUNTER_LAYER_COLUMNS = ("punto_medida", "seq", "timestamp", "intensidad", "modified", "lon", "lat")
PARKING_LAYER_COLUMNS = ("id", "seq", "timestamp", "plazas", "lon", "lat")


def latest_stations(records: DataFrame) -> DataFrame:
    """'Bike Status': newest reading per station id, with its tooltip fields."""
    newest = latest_per_key(records, "id", ["name", "empty_slots", "free_bikes", "location"])
    return newest.select(*STATION_LAYER_COLUMNS[:-2], F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))


def latest_traffic(records: DataFrame) -> DataFrame:
    """'Traffic Status': newest state per road segment, with its polyline."""
    newest = latest_per_key(records, "idtramo", ["denominacion", "estado", "modified", "location"])
    return newest.select(*TRAFFIC_LAYER_COLUMNS[:-1], F.col("location.coordinates").alias("coordinates"))


def latest_counters(records: DataFrame) -> DataFrame:
    """'Bike Traffic Intensity': newest reading per bicycle counter."""
    newest = latest_per_key(records, "punto_medida", ["intensidad", "modified", "location"])
    return newest.select(*COUNTER_LAYER_COLUMNS[:-2], F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))


def latest_parking(records: DataFrame, with_tipo: bool = False) -> DataFrame:
    """'Public Bike Parking' (hidden by default): newest record per parking spot."""
    extra = ["tipo"] if with_tipo else []
    newest = latest_per_key(records, "id", ["plazas", *extra, "location"])
    return newest.select(
        "id", "seq", "timestamp", "plazas", *extra, F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat")
    )


def layer_in_range(records: DataFrame, as_of, span: Span, layer) -> DataFrame:
    """A layer over the records stamped in ``[as_of - span, as_of]``."""
    return layer(in_window(records, as_of, span))


def ramp(layer: DataFrame, value: str) -> Column:
    """Position of ``value`` between the layer's minimum and maximum, 0..1.

    The minimum and maximum are scalar subqueries over the layer (one small
    aggregate, merged by the optimizer), so no row is moved to one partition
    and nothing is cross-joined. 0 when all values are equal; null for a null value.
    """
    lo = layer.agg(F.min(value)).scalar()
    hi = layer.agg(F.max(value)).scalar()
    x = F.col(value).cast("double")
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (x - lo.cast("double")) / (hi - lo).cast("double")
    )


def station_ramp_layer(layer: DataFrame) -> DataFrame:
    """Stations placed on the green-to-red ramp by free bikes."""
    return layer.select("id", "free_bikes", ramp(layer, "free_bikes").alias("ramp"), "lon", "lat")


def counter_ramp_layer(layer: DataFrame) -> DataFrame:
    """Counters placed on the blue ramp by cyclist count."""
    return layer.select("punto_medida", "intensidad", ramp(layer, "intensidad").alias("ramp"), "lon", "lat")


# Traffic colour stops as the saved map declares them: state 0 green, 1 and above red.
TRAFFIC_STATE_STOPS = ((0, "#40d01f"), (1, "#FF0000"), (2, "#FF0000"), (3, "#FF0000"))


def step_color(value: Column, stops=TRAFFIC_STATE_STOPS) -> Column:
    """Colour of the greatest stop not above ``value``; null below the first stop."""
    out = F.lit(None).cast("string")
    for stop, color in stops:
        out = F.when(value >= F.lit(stop), F.lit(color)).otherwise(out)
    return out


def traffic_state_layer(layer: DataFrame) -> DataFrame:
    """Road segments coloured by current congestion state."""
    return layer.select("idtramo", "estado", step_color(F.col("estado")).alias("color"), "coordinates")


def in_viewport(layer: DataFrame, min_lon: float, max_lon: float, min_lat: float, max_lat: float) -> DataFrame:
    """Rows of a point layer whose ``lon``/``lat`` lie in the box, bounds inclusive."""
    return layer.where(F.col("lon").between(min_lon, max_lon) & F.col("lat").between(min_lat, max_lat))


def in_area(records: DataFrame, min_lon: float, max_lon: float, min_lat: float, max_lat: float) -> DataFrame:
    """Stored records whose point lies in the box, or whose polyline shares a point with it, bounds inclusive."""
    if "coordinates" in records.schema["location"].dataType.names:
        return records.where(line_touches_box(F.col("location.coordinates"), min_lon, max_lon, min_lat, max_lat))
    return records.where(F.col("location.lon").between(min_lon, max_lon) & F.col("location.lat").between(min_lat, max_lat))
