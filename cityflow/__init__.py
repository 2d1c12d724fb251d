"""cityflow: batch and streaming jobs for city-mobility feeds on Apache Spark.

The package turns raw feed messages (bike-share stations, bicycle counters,
bicycle parking, road traffic) and landed HTTP snapshots into clean,
date-partitioned tables, and answers the questions behind a live city
dashboard: the latest state of each entity, totals and means over a
trailing time range, top stations, and classified map layers.

Layout:
    functions/  Column-level building blocks (parsing, time, projection, bands)
    sources/    readers for message tables, snapshots, stored tables, schema inference
    operators/  DataFrame -> DataFrame operators (feed normalisers, latest, aggregates)
    plans/      whole jobs: dashboard evaluation, replays, backfill, exports
    streaming/  Structured Streaming versions of the feed and state jobs
"""

__version__ = "0.1.0"
