"""Reference SQL (DuckDB) for the catalogue's jobs, used by the tests as an independent check.

Each constant is one complete query over the raw tables registered as views
under their names (``station_messages``, ``counter_messages``,
``parking_messages``, ``traffic_messages``, ``station_snapshots``). The
normalising rules are restated in DuckDB's JSON functions, so a query's
logic is checked against a second engine; ``as_of`` defaults are the same
(the newest ingest second of the tables read).
"""

from __future__ import annotations

from cityflow.functions import geo

# --- scalar building blocks ------------------------------------------------

_INT_RE = r"\s*[+-]?[0-9]+\s*"
_ISO_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"


def _int(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '{_INT_RE}') THEN TRY_CAST(trim({t}) AS BIGINT) END)"


def _blank0(t: str) -> str:
    return f"(CASE WHEN {t} = '' THEN CAST(0 AS BIGINT) ELSE {_int(t)} END)"


def _iso(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '{_ISO_RE}') THEN TRY_CAST({t} AS TIMESTAMPTZ) END)"


def _sec(t: str) -> str:
    return f"to_timestamp(floor(epoch({t})))"


def _has(js: str, key: str) -> str:
    return f"(json_type({js}, '$.{key}') IS NOT NULL)"


def _txt(js: str, key: str) -> str:
    return f"json_extract_string({js}, '$.{key}')"


def _in_utm(e: str, n: str) -> str:
    return f"({e} >= {geo.EASTING_MIN} AND {e} < {geo.EASTING_MAX} AND {n} >= {geo.NORTHING_MIN} AND {n} <= {geo.NORTHING_MAX})"


def _utm(e: str, n: str) -> tuple[str, str]:
    """(lon, lat) SQL for UTM zone 30 north, the same Krueger series as the Spark code."""
    scale = geo.UTM_K0 * geo._RECTIFYING_RADIUS
    xi = f"(({n}) / {scale!r})"
    eta = f"((({e}) - {geo.UTM_FALSE_EASTING!r}) / {scale!r})"
    xp = xi + "".join(f" - {b!r} * sin({2 * j} * {xi}) * cosh({2 * j} * {eta})" for j, b in enumerate(geo._BETA, 1))
    ep = eta + "".join(f" - {b!r} * cos({2 * j} * {xi}) * sinh({2 * j} * {eta})" for j, b in enumerate(geo._BETA, 1))
    chi = f"asin(sin({xp}) / cosh({ep}))"
    lat = f"degrees({chi}" + "".join(f" + {d!r} * sin({2 * j} * {chi})" for j, d in enumerate(geo._DELTA, 1)) + ")"
    lon = f"(degrees(atan2(sinh({ep}), cos({xp}))) - 3.0)"
    return lon, lat


def _first(*rules: tuple[str, str]) -> str:
    return "CASE " + " ".join(f"WHEN coalesce({cond}, true) THEN '{reason}'" for cond, reason in rules) + " END"


def _missing(js: str, keys, prefix: str = "") -> list[tuple[str, str]]:
    return [(f"NOT {_has(js, k)}", f"missing key {prefix}{k}") for k in keys]


def _object(src: str) -> str:
    return f"(SELECT seq, ingest_ts, value, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS js FROM {src})"


# --- the four normalisers, as CTE bodies over a message source --------------


def stations_parsed(src: str = "station_messages", stamp: str = "ingest") -> str:
    keys = ("id", "name", "free_bikes", "empty_slots", "latitude", "longitude", "timestamp", "extra")
    extra_keys = ("address", "banking", "bonus", "status", "uid")
    rules = [
        ("js IS NULL", "not a JSON object"),
        *_missing("js", keys),
        ("ex IS NULL", "extra is not an object"),
        *_missing("ex", extra_keys, "extra."),
        ("lat IS NULL OR lat < -90 OR lat > 90", "latitude null or out of range"),
        ("lon IS NULL OR lon < -180 OR lon > 180", "longitude null or out of range"),
        (f"es_t IS NOT NULL AND {_int('es_t')} IS NULL", "empty_slots is not an integer"),
        (f"fb_t IS NOT NULL AND {_int('fb_t')} IS NULL", "free_bikes is not an integer"),
        ("src_ts IS NULL", "timestamp is not an ISO-8601 instant"),
    ]
    time_cols = (
        f"src_ts AS modified, {_sec('ingest_ts')} AS timestamp," if stamp == "ingest" else "src_ts AS timestamp,"
    )
    return f"""
    SELECT seq, ingest_ts, value, {_first(*rules)} AS reason,
      {_int('es_t')} AS empty_slots, {_int('fb_t')} AS free_bikes,
      {_txt('js', 'id')} AS id, {_txt('js', 'name')} AS name,
      {time_cols}
      lat AS latitude, lon AS longitude,
      {_txt('ex', 'address')} AS address,
      TRY_CAST({_txt('ex', 'banking')} AS BOOLEAN) AS banking,
      TRY_CAST({_txt('ex', 'bonus')} AS BOOLEAN) AS bonus,
      {_txt('ex', 'status')} AS status,
      {_int(_txt('ex', 'uid'))} AS uid,
      struct_pack(lon := lon, lat := lat) AS location
    FROM (
      SELECT *, TRY_CAST({_txt('js', 'latitude')} AS DOUBLE) AS lat, TRY_CAST({_txt('js', 'longitude')} AS DOUBLE) AS lon,
        {_iso(_txt('js', 'timestamp'))} AS src_ts, {_txt('js', 'empty_slots')} AS es_t, {_txt('js', 'free_bikes')} AS fb_t,
        CASE WHEN json_type(js, '$.extra') = 'OBJECT' THEN json_extract(js, '$.extra') END AS ex
      FROM {_object(src)}
    )"""


def counters_parsed(src: str = "counter_messages") -> str:
    lon, lat = _utm("e", "n")
    keys = ("modified", "intensidad", "punto_medida", "angulo", "ycoord", "xcoord")
    rules = [
        ("js IS NULL", "not a JSON object"),
        *_missing("js", keys),
        ("e IS NULL", "ycoord (easting) is not a number"),
        ("n IS NULL", "xcoord (northing) is not a number"),
        (f"NOT {_in_utm('e', 'n')}", "point outside the UTM ranges"),
        ("cnt IS NULL", "intensidad is neither blank nor an integer"),
        ("modified IS NULL", "modified is not an ISO-8601 instant"),
    ]
    return f"""
    SELECT seq, ingest_ts, value, {_first(*rules)} AS reason,
      modified, cnt AS intensidad, {_txt('js', 'punto_medida')} AS punto_medida, {_txt('js', 'angulo')} AS angulo,
      {_sec('ingest_ts')} AS timestamp, {_txt('js', 'ycoord')} AS ycoord, {_txt('js', 'xcoord')} AS xcoord,
      struct_pack(lon := {lon}, lat := {lat}) AS location
    FROM (
      SELECT *, {_blank0(_txt('js', 'intensidad'))} AS cnt,
        TRY_CAST({_txt('js', 'ycoord')} AS DOUBLE) AS e, TRY_CAST({_txt('js', 'xcoord')} AS DOUBLE) AS n,
        {_iso(_txt('js', 'modified'))} AS modified
      FROM {_object(src)}
    )"""


def parking_parsed(src: str = "parking_messages") -> str:
    lon, lat = _utm("e", "n")
    rules = [
        ("js IS NULL", "not a JSON object"),
        *_missing("js", ("geometry", "properties")),
        ("ge IS NULL", "geometry is not an object"),
        *_missing("ge", ("coordinates",), "geometry."),
        ("pr IS NULL", "properties is not an object"),
        *_missing("pr", ("plazas", "tipo", "id"), "properties."),
        ("e IS NULL OR n IS NULL", "fewer than two coordinates"),
        (f"NOT {_in_utm('e', 'n')}", "point outside the UTM ranges"),
        ("plazas IS NULL", "plazas is not an integer"),
    ]
    return f"""
    SELECT seq, ingest_ts, value, {_first(*rules)} AS reason,
      {_sec('ingest_ts')} AS timestamp, plazas, {_txt('pr', 'tipo')} AS tipo, {_txt('pr', 'id')} AS id,
      struct_pack(lon := {lon}, lat := {lat}) AS location
    FROM (
      SELECT *, c[1] AS e, c[2] AS n, {_int(_txt('pr', 'plazas'))} AS plazas
      FROM (
        SELECT *,
          CASE WHEN json_type(js, '$.geometry') = 'OBJECT' AND json_type(js, '$.geometry.coordinates') = 'ARRAY'
               THEN json_transform(json_extract(js, '$.geometry.coordinates'), '["DOUBLE"]') END AS c,
          CASE WHEN json_type(js, '$.geometry') = 'OBJECT' THEN json_extract(js, '$.geometry') END AS ge,
          CASE WHEN json_type(js, '$.properties') = 'OBJECT' THEN json_extract(js, '$.properties') END AS pr
        FROM {_object(src)}
      )
    )"""


def traffic_parsed(src: str = "traffic_messages") -> str:
    lon, lat = _utm("p[1]", "p[2]")
    keys = ("idtramo", "denominacion", "modified", "estado", "coordinates")
    vertex_ok = f"coalesce(len(p) >= 2 AND {_in_utm('p[1]', 'p[2]')}, false)"
    rules = [
        ("js IS NULL", "not a JSON object"),
        *_missing("js", keys),
        ("v IS NULL", "coordinates is not a list of numeric vertices"),
        (f"NOT (len(v) = 0 OR list_bool_and(list_transform(v, lambda p: {vertex_ok})))",
         "a vertex is missing an ordinate or lies outside the UTM ranges"),
        ("idtramo IS NULL", "idtramo is neither blank nor an integer"),
        ("estado IS NULL", "estado is neither blank nor an integer"),
        ("modified IS NULL", "modified is not an ISO-8601 instant"),
    ]
    return f"""
    SELECT seq, ingest_ts, value, {_first(*rules)} AS reason,
      idtramo, {_txt('js', 'denominacion')} AS denominacion, modified, estado, {_sec('ingest_ts')} AS timestamp,
      struct_pack(type := 'linestring', coordinates := list_transform(v, lambda p: [{lon}, {lat}])) AS location
    FROM (
      SELECT *, {_blank0(_txt('js', 'idtramo'))} AS idtramo, {_blank0(_txt('js', 'estado'))} AS estado,
        {_iso(_txt('js', 'modified'))} AS modified,
        CASE WHEN json_valid(ct) AND json_type(ct) = 'ARRAY' THEN json_transform(ct, '[["DOUBLE"]]') END AS v
      FROM (
        SELECT *, regexp_replace(translate({_txt('js', 'coordinates')}, '()', '[]'), ',\\s*\\]', ']', 'g') AS ct
        FROM {_object(src)}
      )
    )"""


STATION_COLUMNS = "seq, empty_slots, free_bikes, id, name, modified, timestamp, latitude, longitude, address, banking, bonus, status, uid, location"
STATION_SOURCE_COLUMNS = "seq, empty_slots, free_bikes, id, name, timestamp, latitude, longitude, address, banking, bonus, status, uid, location"
COUNTER_COLUMNS = "seq, modified, intensidad, punto_medida, angulo, timestamp, ycoord, xcoord, location"
PARKING_COLUMNS = "seq, timestamp, plazas, tipo, id, location"
TRAFFIC_COLUMNS = "seq, idtramo, denominacion, modified, estado, timestamp, location"
REJECT_COLUMNS = "seq, ingest_ts, value, reason"

_FEEDS = f"""
  st AS (SELECT * FROM ({stations_parsed()}) WHERE reason IS NULL),
  co AS (SELECT * FROM ({counters_parsed()}) WHERE reason IS NULL),
  pk AS (SELECT * FROM ({parking_parsed()}) WHERE reason IS NULL),
  tr AS (SELECT * FROM ({traffic_parsed()}) WHERE reason IS NULL)"""


def _latest_ingest(*tables: str) -> str:
    union = " UNION ALL ".join(f"SELECT ingest_ts FROM {t}" for t in tables)
    return f"(SELECT {_sec('max(ingest_ts)')} FROM ({union}))"


def _with(as_of_tables: tuple[str, ...], body: str) -> str:
    return f"WITH {_FEEDS},\n  p AS (SELECT {_latest_ingest(*as_of_tables)} AS as_of)\n{body}"


_AS_OF = "(SELECT as_of FROM p)"


def _in(interval: str, ts: str = "timestamp") -> str:
    return f"{ts} BETWEEN {_AS_OF} - INTERVAL {interval} AND {_AS_OF}"


_ST = ("station_messages",)

# --- normalisers and quarantine ---------------------------------------------

NORMALISE_STATIONS_INGEST_TIME_SQL = f"SELECT {STATION_COLUMNS} FROM ({stations_parsed()}) WHERE reason IS NULL"
NORMALISE_STATIONS_SOURCE_TIME_SQL = f"SELECT {STATION_SOURCE_COLUMNS} FROM ({stations_parsed(stamp='source')}) WHERE reason IS NULL"
NORMALISE_BIKE_COUNTERS_SQL = f"SELECT {COUNTER_COLUMNS} FROM ({counters_parsed()}) WHERE reason IS NULL"
NORMALISE_BIKE_PARKING_SQL = f"SELECT {PARKING_COLUMNS} FROM ({parking_parsed()}) WHERE reason IS NULL"
NORMALISE_TRAFFIC_SEGMENTS_SQL = f"SELECT {TRAFFIC_COLUMNS} FROM ({traffic_parsed()}) WHERE reason IS NULL"
STATION_REJECTS_SQL = f"SELECT {REJECT_COLUMNS} FROM ({stations_parsed()}) WHERE reason IS NOT NULL"
COUNTER_REJECTS_SQL = f"SELECT {REJECT_COLUMNS} FROM ({counters_parsed()}) WHERE reason IS NOT NULL"
PARKING_REJECTS_SQL = f"SELECT {REJECT_COLUMNS} FROM ({parking_parsed()}) WHERE reason IS NOT NULL"
TRAFFIC_REJECTS_SQL = f"SELECT {REJECT_COLUMNS} FROM ({traffic_parsed()}) WHERE reason IS NOT NULL"

STATION_INDEX_SCAN_SQL = (
    f"SELECT {STATION_COLUMNS} FROM ({stations_parsed()}) WHERE reason IS NULL UNION ALL "
    f"SELECT seq, empty_slots, free_bikes, id, name, CAST(NULL AS TIMESTAMPTZ) AS modified, timestamp, latitude, longitude, "
    f"address, banking, bonus, status, uid, location FROM ({stations_parsed(stamp='source')}) WHERE reason IS NULL"
)

_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(epoch({t}) / 86400) AS INTEGER))"


def _backfill_part(feed: str, parsed: str) -> str:
    d_ts, d_in = _UTC_DATE.format(t="timestamp"), _UTC_DATE.format(t="ingest_ts")
    return f"""
    SELECT '{feed}' AS feed, s.day, s.stored, coalesce(r.rejected, 0) AS rejected FROM
      (SELECT {d_ts} AS day, count(*) AS stored FROM ({parsed}) WHERE reason IS NULL GROUP BY 1) s
      LEFT JOIN (SELECT {d_in} AS day, count(*) AS rejected FROM ({parsed}) WHERE reason IS NOT NULL GROUP BY 1) r
      ON s.day = r.day"""


BACKFILL_FEED_TABLES_SQL = " UNION ALL ".join(
    _backfill_part(f, p)
    for f, p in (
        ("stations", stations_parsed()),
        ("counters", counters_parsed()),
        ("parking", parking_parsed()),
        ("traffic", traffic_parsed()),
    )
)

# --- station panels ---------------------------------------------------------

TOTAL_EMPTY_SLOTS_SQL = _with(_ST, f"SELECT CAST(coalesce(sum(empty_slots), 0) AS BIGINT) AS total_empty_slots FROM st WHERE {_in('5 MINUTE')}")
TOTAL_FREE_BIKES_SQL = _with(_ST, f"SELECT CAST(coalesce(sum(free_bikes), 0) AS BIGINT) AS total_free_bikes FROM st WHERE {_in('5 MINUTE')}")
AVG_EMPTY_SLOTS_SQL = _with(_ST, f"SELECT avg(empty_slots) AS avg_empty_slots, avg(empty_slots) / 100.0 AS percent FROM st WHERE {_in('7 MINUTE')}")
AVG_FREE_BIKES_SQL = _with(_ST, f"SELECT avg(free_bikes) AS avg_free_bikes, avg(free_bikes) / 100.0 AS percent FROM st WHERE {_in('7 MINUTE')}")


def _gauge(column: str, stops: tuple[int, ...], colors: tuple[str, ...], interval: str) -> str:
    return _with(
        _ST,
        f"""SELECT total, band, CASE band WHEN 0 THEN '{colors[0]}' WHEN 1 THEN '{colors[1]}' ELSE '{colors[2]}' END AS color
        FROM (SELECT total, CAST(CASE WHEN total >= {stops[2]} THEN 2 WHEN total >= {stops[1]} THEN 1 ELSE 0 END AS INTEGER) AS band
              FROM (SELECT CAST(coalesce(sum({column}), 0) AS BIGINT) AS total FROM st WHERE {_in(interval)}))""",
    )


EMPTY_SLOTS_GAUGE_SQL = _gauge("empty_slots", (0, 1000, 2000, 5000), ("red", "yellow", "green"), "5 MINUTE")
FREE_BIKES_GAUGE_SQL = _gauge("free_bikes", (0, 2000, 6000, 10000), ("green", "yellow", "red"), "5 MINUTE")

_SUMS = f"""SELECT name, CAST(coalesce(sum(empty_slots), 0) AS BIGINT) AS empty_slots, CAST(coalesce(sum(free_bikes), 0) AS BIGINT) AS free_bikes
  FROM st WHERE {_in('7 MINUTE')} AND name IS NOT NULL GROUP BY name"""

SUM_BY_NAME_SQL = _with(_ST, _SUMS)


def _top(column: str, sums: str = _SUMS) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY {column} DESC, name ASC) AS INTEGER) AS rank, name, {column} AS total
      FROM ({sums}) ORDER BY {column} DESC, name ASC LIMIT 5"""


TOP_EMPTY_SLOTS_SQL = _with(_ST, _top("empty_slots"))
TOP_FREE_BIKES_SQL = _with(_ST, _top("free_bikes"))


def _latest(src: str, key: str, cols: str, where: str) -> str:
    return f"""SELECT {cols} FROM (
      SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY timestamp DESC, seq DESC) AS rn FROM {src}
      WHERE {key} IS NOT NULL AND {where}) WHERE rn = 1"""


_ST_LAYER = "id, seq, timestamp, name, empty_slots, free_bikes, location.lon AS lon, location.lat AS lat"
_TR_LAYER = "idtramo, seq, timestamp, denominacion, estado, modified, location.coordinates AS coordinates"
_CO_LAYER = "punto_medida, seq, timestamp, intensidad, modified, location.lon AS lon, location.lat AS lat"
_PK_LAYER = "id, seq, timestamp, plazas, location.lon AS lon, location.lat AS lat"

LATEST_STATIONS_SQL = _with(_ST, _latest("st", "id", _ST_LAYER, _in("7 MONTH")))
LATEST_TRAFFIC_SQL = _with(("traffic_messages",), _latest("tr", "idtramo", _TR_LAYER, _in("7 MONTH")))
LATEST_COUNTERS_SQL = _with(("counter_messages",), _latest("co", "punto_medida", _CO_LAYER, _in("7 MONTH")))
LATEST_PARKING_SQL = _with(("parking_messages",), _latest("pk", "id", _PK_LAYER, _in("7 MONTH")))

CURRENT_STATION_TOTALS_SQL = _with(
    _ST,
    f"""SELECT count(*) AS stations, CAST(coalesce(sum(empty_slots), 0) AS BIGINT) AS empty_slots,
      CAST(coalesce(sum(free_bikes), 0) AS BIGINT) AS free_bikes FROM ({_latest('st', 'id', _ST_LAYER, _in('7 MINUTE'))})""",
)
CURRENT_TOP_FREE_BIKES_SQL = _with(
    _ST,
    _top(
        "free_bikes",
        f"""SELECT name, CAST(coalesce(sum(free_bikes), 0) AS BIGINT) AS free_bikes
        FROM ({_latest('st', 'id', _ST_LAYER, _in('7 MINUTE'))}) WHERE name IS NOT NULL GROUP BY name""",
    ),
)


def _ramp(layer: str, key: str, value: str) -> str:
    lo, hi = f"(SELECT min({value}) FROM ({layer}))", f"(SELECT max({value}) FROM ({layer}))"
    return f"""SELECT {key}, {value}, CASE WHEN {value} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.0
      ELSE ({value} - {lo}) / CAST({hi} - {lo} AS DOUBLE) END AS ramp, lon, lat
      FROM ({layer}) l"""


STATION_RAMP_LAYER_SQL = _with(_ST, _ramp(_latest("st", "id", _ST_LAYER, _in("7 MONTH")), "id", "free_bikes"))
COUNTER_RAMP_LAYER_SQL = _with(
    ("counter_messages",), _ramp(_latest("co", "punto_medida", _CO_LAYER, _in("7 MONTH")), "punto_medida", "intensidad")
)
TRAFFIC_STATE_LAYER_SQL = _with(
    ("traffic_messages",),
    f"""SELECT idtramo, estado, CASE WHEN estado >= 1 THEN '#FF0000' WHEN estado >= 0 THEN '#40d01f' END AS color, coordinates
      FROM ({_latest('tr', 'idtramo', _TR_LAYER, _in('7 MONTH'))})""",
)
STATIONS_IN_VIEWPORT_SQL = _with(
    _ST,
    f"""SELECT * FROM ({_latest('st', 'id', _ST_LAYER, _in('7 MONTH'))})
      WHERE lon BETWEEN -0.42358 AND -0.22358 AND lat BETWEEN 39.42452 AND 39.52452""",
)

_HIST_ST = "seq, timestamp, id, name, empty_slots, free_bikes, location.lon AS lon, location.lat AS lat"
_HIST_TR = "seq, timestamp, idtramo, denominacion, estado, modified, location.coordinates AS coordinates"
HISTORY_LAYER_STATIONS_SQL = _with(_ST, f"SELECT {_HIST_ST} FROM st WHERE {_in('9 MINUTE')}")
HISTORY_LAYER_TRAFFIC_SQL = _with(("traffic_messages",), f"SELECT {_HIST_TR} FROM tr WHERE {_in('9 MINUTE')}")

MAP_OVERLAY_SQL = _with(
    ("station_messages", "traffic_messages", "counter_messages", "parking_messages"),
    f"""SELECT 1 AS layer, 'Bike Status' AS label, id AS entity, timestamp, free_bikes AS value, [[lon, lat]] AS coordinates
        FROM ({_latest('st', 'id', _ST_LAYER, _in('7 MONTH'))})
      UNION ALL SELECT 2, 'Traffic Status', CAST(idtramo AS VARCHAR), timestamp, estado, coordinates
        FROM ({_latest('tr', 'idtramo', _TR_LAYER, _in('7 MONTH'))})
      UNION ALL SELECT 3, 'Bike Traffic Intensity', punto_medida, timestamp, intensidad, [[lon, lat]]
        FROM ({_latest('co', 'punto_medida', _CO_LAYER, _in('7 MONTH'))})""",
)


def _panels(gauge: str, pct: str, table: str) -> str:
    sums = _SUMS.replace("7 MINUTE", table)

    def gauge_rows(column, stops, panel):
        return f"""SELECT '{panel}' AS panel, CAST(NULL AS INTEGER) AS rank, CAST(NULL AS VARCHAR) AS name, CAST(total AS DOUBLE) AS value,
          CAST(CASE WHEN total >= {stops[2]} THEN 2 WHEN total >= {stops[1]} THEN 1 ELSE 0 END AS INTEGER) AS band
          FROM (SELECT coalesce(sum({column}), 0) AS total FROM st WHERE {_in(gauge)})"""

    def pct_rows(column, panel):
        return f"""SELECT '{panel}', NULL, NULL, avg({column}) / 100.0, NULL FROM st WHERE {_in(pct)}"""

    def top_rows(column, panel):
        return f"SELECT '{panel}', rank, name, CAST(total AS DOUBLE), NULL FROM ({_top(column, sums)})"

    return " UNION ALL ".join(
        [
            gauge_rows("empty_slots", (0, 1000, 2000, 5000), "empty_slots_gauge"),
            gauge_rows("free_bikes", (0, 2000, 6000, 10000), "free_bikes_gauge"),
            pct_rows("empty_slots", "empty_slots_percent"),
            pct_rows("free_bikes", "free_bikes_percent"),
            top_rows("empty_slots", "top_empty_slots"),
            top_rows("free_bikes", "top_free_bikes"),
        ]
    )


DASHBOARD_PANELS_SQL = _with(_ST, _panels("5 MINUTE", "7 MINUTE", "7 MINUTE"))
FIRST_DASHBOARD_PANELS_SQL = _with(("station_messages", "traffic_messages"), _panels("9 MINUTE", "9 MINUTE", "9 MINUTE"))

_GRID = f"""g AS (
    SELECT to_timestamp(b.t0 + k * 300) AS as_of FROM
      (SELECT floor(epoch(min(ingest_ts)) / 300) * 300 AS t0, floor(epoch(max(ingest_ts))) AS t1 FROM station_messages) b,
      range(0, CAST(floor((b.t1 - b.t0) / 300) AS BIGINT) + 1) r(k))"""

GAUGE_HISTORY_SQL = f"""WITH {_FEEDS}, {_GRID}
SELECT g.as_of,
  CAST(coalesce(sum(CASE WHEN st.timestamp >= g.as_of - INTERVAL 5 MINUTE THEN empty_slots END), 0) AS BIGINT) AS total_empty_slots,
  CAST(coalesce(sum(CASE WHEN st.timestamp >= g.as_of - INTERVAL 5 MINUTE THEN free_bikes END), 0) AS BIGINT) AS total_free_bikes,
  avg(empty_slots) AS avg_empty_slots, avg(free_bikes) AS avg_free_bikes
FROM g LEFT JOIN st ON st.timestamp BETWEEN g.as_of - INTERVAL 7 MINUTE AND g.as_of
GROUP BY g.as_of"""

TOP_FREE_BIKES_HISTORY_SQL = f"""WITH {_FEEDS}, {_GRID}
SELECT as_of, CAST(rank AS INTEGER) AS rank, name, total FROM (
  SELECT as_of, name, total, row_number() OVER (PARTITION BY as_of ORDER BY total DESC, name ASC) AS rank FROM (
    SELECT g.as_of, st.name, CAST(coalesce(sum(free_bikes), 0) AS BIGINT) AS total
    FROM g JOIN st ON st.timestamp BETWEEN g.as_of - INTERVAL 7 MINUTE AND g.as_of
    WHERE st.name IS NOT NULL GROUP BY g.as_of, st.name))
WHERE rank <= 5"""

PARSE_GEO_POINTS_SQL = f"""WITH {_FEEDS}
SELECT 'stations' AS feed, seq, location.lon AS lon, location.lat AS lat FROM st
UNION ALL SELECT 'counters', seq, location.lon, location.lat FROM co
UNION ALL SELECT 'parking', seq, location.lon, location.lat FROM pk"""

# --- streams (their final results equal the batch jobs) ---------------------

STREAM_ALL_FEEDS_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, seq, reason IS NULL AS stored FROM ({p})"
    for f, p in (
        ("stations", stations_parsed()),
        ("counters", counters_parsed()),
        ("parking", parking_parsed()),
        ("traffic", traffic_parsed()),
    )
)

_ALL = "timestamp IS NOT NULL"
STREAM_LATEST_STATIONS_SQL = _with(_ST, _latest("st", "id", _ST_LAYER, _ALL))
STREAM_LATEST_TRAFFIC_SQL = _with(_ST, _latest("tr", "idtramo", _TR_LAYER, _ALL))
STREAM_LATEST_COUNTERS_SQL = _with(_ST, _latest("co", "punto_medida", _CO_LAYER, _ALL))
STREAM_LATEST_PARKING_SQL = _with(
    _ST, _latest("pk", "id", "id, seq, timestamp, plazas, tipo, location.lon AS lon, location.lat AS lat", _ALL)
)

# --- snapshots straight to stations ---------------------------------------

_SNAPSHOT_ELEMENTS = """(
  SELECT snapshot_id * 1048576 + pos AS seq, fetched_at AS ingest_ts, elem AS value FROM (
    SELECT snapshot_id, fetched_at, CAST(pos AS INTEGER) AS pos,
      CAST(json_extract(body, '$.network.stations[' || pos || ']') AS VARCHAR) AS elem
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.network.stations') AS BIGINT))) AS pos
          FROM station_snapshots
          WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'OBJECT'
            AND json_type(body, '$.network.stations') = 'ARRAY'))
  WHERE elem <> 'null')"""

INGEST_SNAPSHOTS_TO_STATIONS_SQL = f"""SELECT CAST(floor(seq / 1048576) AS BIGINT) AS snapshot_id, CAST(seq % 1048576 AS INTEGER) AS pos,
  empty_slots, free_bikes, id, name, modified, timestamp, latitude, longitude, address, banking, bonus, status, uid, location
FROM ({stations_parsed(_SNAPSHOT_ELEMENTS)}) WHERE reason IS NULL"""
