"""Station-feed HTTP snapshots: polling endpoints, and splitting bodies into messages.

A snapshot row is one HTTP response of the station poller: ``snapshot_id,
target_id, url, fetched_at, status, content_type, body``. A successful body is
``{"network": {..., "stations": [ ... ]}}`` and is split into one message per
array element. Splitting is a narrow ``posexplode``: no shuffle, and one
snapshot's elements stay in the task that read it.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cityflow.functions.parsing import parse_once, sole_json
from cityflow.functions.time import epoch_micros

_BODY = "struct<network:struct<stations:array<string>>,own:string>"

SPLIT_COLUMNS = ("snapshot_id", "pos", "fetched_at", "value")
QUARANTINE_COLUMNS = ("snapshot_id", "target_id", "url", "fetched_at", "status", "reason")


def _parsed(snapshots: DataFrame) -> DataFrame:
    return parse_once(snapshots, "_b", sole_json(F.col("body"), _BODY))


def _split_reason() -> Column:
    ok_status = F.col("status").between(200, 299)
    return (
        F.when(~F.coalesce(ok_status, F.lit(False)), F.lit("status is not 2xx"))
        .when(F.col("body").isNull(), F.lit("null body"))
        .when(F.col("_b").isNull(), F.lit("body is not a JSON object"))
        .when(F.col("_b.network.stations").isNull(), F.lit("no network.stations array"))
    )


def split_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per station element of each successful snapshot: ``snapshot_id, pos, fetched_at, value``.

    A snapshot is used when its status is 2xx and its body is a JSON object
    whose ``network.stations`` is an array. A null element becomes ``''``;
    other elements keep their JSON text, texts in quotes. Repeated bodies are all split.
    """
    parsed = _parsed(snapshots).withColumn("_reason", _split_reason()).where(F.col("_reason").isNull())
    # The parsed elements have lost the quotes of those that are texts.
    elements = F.try_variant_get(F.try_parse_json("body"), "$.network.stations", "array<variant>")
    texts = F.transform(elements, lambda v: F.when(F.schema_of_variant(v) == "STRING", F.to_json(v)))
    return (
        parse_once(parsed, "_texts", texts)
        .select("snapshot_id", "fetched_at", "_texts", F.posexplode(F.col("_b.network.stations")).alias("pos", "_elem"))
        .select("snapshot_id", F.col("pos").cast("int"), "fetched_at", F.coalesce(F.get("_texts", "pos"), "_elem", F.lit("")).alias("value"))
    )


def unsplittable_snapshots(snapshots: DataFrame) -> DataFrame:
    """2xx snapshots whose body cannot be split, with the reason: the quarantine."""
    parsed = _parsed(snapshots).withColumn("reason", _split_reason())
    return parsed.where(F.col("reason").isNotNull() & (F.col("reason") != F.lit("status is not 2xx"))).select(
        *QUARANTINE_COLUMNS
    )


def as_messages(split: DataFrame, first: int = 0) -> DataFrame:
    """Split elements as message envelopes: ``snapshot_id, pos, seq, ingest_ts, value``.

    ``seq`` numbers the messages from ``first`` without gaps, by day, snapshot and place, so that
    splitting the same snapshots again publishes the same messages. Days are numbered side by side: no task orders more
    than the snapshots of one day. Null elements are published as ``''``, which the normalisers quarantine.
    """
    day = F.floor(F.unix_seconds("fetched_at") / 86_400)
    before = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy(day.alias("day"), F.col("snapshot_id").alias("of"), F.col("fetched_at").alias("at")).agg((F.max("pos") + 1).alias("n"))
    days = sizes.groupBy(F.col("day").alias("on")).agg(F.sum("n").alias("n"))
    days = days.select("on", F.coalesce(F.sum("n").over(before(F.lit(0)).orderBy("on")), F.lit(0)).alias("earlier_days"))
    starts = sizes.select("of", "at", "day", F.coalesce(F.sum("n").over(before("day").orderBy("of", "at")), F.lit(0)).alias("start")).join(
        days, F.col("day") == F.col("on")
    )
    return split.join(starts, (F.col("snapshot_id") == F.col("of")) & (F.col("fetched_at") == F.col("at"))).select(
        "snapshot_id", "pos", (F.col("earlier_days") + F.col("start") + F.col("pos") + first).alias("seq"), F.col("fetched_at").alias("ingest_ts"), "value"
    )


# ---------------------------------------------------------------------------
# Polling
# ---------------------------------------------------------------------------

FETCH_SCHEMA = (
    "target_id bigint, url string, due_at timestamp, fetched_at timestamp, status int, "
    "content_type string, headers string, body string, error string"
)

Fetcher = Callable[[str, float, float, bool], tuple[int | None, dict, str | None, str | None]]


def http_fetch(url: str, connect_timeout: float, read_timeout: float, follow_redirects: bool):
    """GET ``url``; returns ``(status, headers, body, error)``. Never raises.

    A redirect is returned as is when ``follow_redirects`` is false.
    """
    import http.client
    import urllib.error
    import urllib.request

    class _NoRedirect(urllib.request.HTTPRedirectHandler):
        def redirect_request(self, *args, **kwargs):
            return None

    def with_read_timeout(connection: type) -> type:
        class _Connection(connection):
            def connect(self):
                super().connect()
                self.sock.settimeout(read_timeout)

        return _Connection

    class _Http(urllib.request.HTTPHandler):
        def http_open(self, req):
            return self.do_open(with_read_timeout(http.client.HTTPConnection), req)

    class _Https(urllib.request.HTTPSHandler):
        def https_open(self, req):
            return self.do_open(with_read_timeout(http.client.HTTPSConnection), req)

    opener = urllib.request.build_opener(_Http(), _Https(), *([] if follow_redirects else [_NoRedirect()]))
    try:
        with opener.open(url, timeout=connect_timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            return resp.status, dict(resp.headers.items()), body, None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp else None
        return e.code, dict(e.headers.items()) if e.headers else {}, body, None
    except Exception as e:  # network errors are recorded as a row, not raised
        return None, {}, None, f"{type(e).__name__}: {e}"


def due_polls(targets: DataFrame, start: dt.datetime, end: dt.datetime, network: str) -> DataFrame:
    """Every poll due in ``[start, end]``: each enabled target at ``start + k * period_s``.

    ``{network}`` in the URL template is replaced by ``network``.
    """
    start_us, end_us = epoch_micros(start), epoch_micros(end)
    k_max = F.floor(F.lit(end_us - start_us) / (F.col("period_s") * F.lit(1_000_000))).cast("bigint")
    return (
        targets.where(F.col("enabled") & (F.col("period_s") > 0))
        .withColumn("_k_max", k_max)
        .where(F.col("_k_max") >= 0)
        .withColumn("k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_k_max"))))
        .select(
            "target_id",
            F.replace(F.col("url_template"), F.lit("{network}"), F.lit(network)).alias("url"),
            F.timestamp_micros(F.lit(start_us) + F.col("k") * F.col("period_s") * F.lit(1_000_000)).alias("due_at"),
            "connect_timeout_s",
            "read_timeout_s",
            "follow_redirects",
        )
    )


def polls_due_between(targets: DataFrame, after: dt.datetime, upto: dt.datetime, network: str) -> DataFrame:
    """Polls of enabled targets at multiples of their period in ``(after, upto]`` (epoch-aligned).

    A poller that ticks every few seconds calls this with the last tick and
    the current one, so each target is polled once per period.
    """
    after_us, upto_us = epoch_micros(after), epoch_micros(upto)
    period_us = F.col("period_s").cast("bigint") * F.lit(1_000_000)
    first = (F.floor(F.lit(after_us) / period_us) + 1).cast("bigint")
    last = F.floor(F.lit(upto_us) / period_us).cast("bigint")
    return (
        targets.where(F.col("enabled") & (F.col("period_s") > 0))
        .withColumn("_first", first)
        .withColumn("_last", last)
        .where(F.col("_first") <= F.col("_last"))
        .withColumn("k", F.explode(F.sequence(F.col("_first"), F.col("_last"))))
        .select(
            "target_id",
            F.replace(F.col("url_template"), F.lit("{network}"), F.lit(network)).alias("url"),
            F.timestamp_micros(F.col("k") * period_us).alias("due_at"),
            "connect_timeout_s",
            "read_timeout_s",
            "follow_redirects",
        )
    )


def fetch_polls(polls: DataFrame, fetch: Fetcher | None = None) -> DataFrame:
    """Run each due poll on the executors and land the response as a row.

    Polls are spread over tasks, so endpoints are called in parallel, and each
    call's time-outs come from its target. A task holds one response at a time.
    ``fetch`` is injectable (tests use one that needs no network).
    """
    fetcher = fetch or http_fetch
    # Ship this module's code with the task, so executors need no installed package to poll.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import json

        for pdf in batches:
            for row in pdf.itertuples(index=False):
                status, headers, body, error = fetcher(
                    row.url, float(row.connect_timeout_s), float(row.read_timeout_s), bool(row.follow_redirects)
                )
                response = {
                    "target_id": row.target_id,
                    "url": row.url,
                    "due_at": row.due_at,
                    "fetched_at": pd.Timestamp.now(tz="UTC"),
                    "status": status,
                    "content_type": (headers or {}).get("Content-Type"),
                    "headers": json.dumps(headers or {}),
                    "body": body,
                    "error": error,
                }
                yield pd.DataFrame([response])

    return polls.repartition("target_id", "due_at").mapInPandas(run, FETCH_SCHEMA)


def land_snapshots(responses: DataFrame) -> DataFrame:
    """Responses as snapshot rows with a deterministic ``snapshot_id`` from target and due time."""
    sid = F.xxhash64(F.col("target_id"), F.col("due_at")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return responses.select(
        sid.alias("snapshot_id"), "target_id", "url", "fetched_at", "status", "content_type", "headers", "body", "error"
    )


# The responses to one request, in order.
ANSWERS = "array<struct<url:string,connect_ms:int,read_ms:int,status:int,headers:array<struct<name:string,value:string>>,body:string>>"


def _answered(answers: Column, connect_s: Column, read_s: Column, follow: Column) -> Column:
    """Walk along a request's recorded answers as the poller would: ``struct<outcome, status, body, waited_ms, open>``."""
    start = F.struct(
        F.lit("connect_timeout").alias("outcome"), F.lit(None).cast("int").alias("status"), F.lit(None).cast("string").alias("body"),
        F.lit(0).cast("bigint").alias("waited_ms"), F.lit(True).alias("open"),
    )

    def step(so_far: Column, answer: Column) -> Column:
        connected = F.coalesce(answer["connect_ms"] <= connect_s * 1000, F.lit(False))
        answered = F.coalesce((answer["read_ms"] <= read_s * 1000) & answer["status"].isNotNull(), F.lit(False))
        named = F.exists(answer["headers"], lambda h: F.coalesce((F.lower(h["name"]) == "location") & (h["value"] != ""), F.lit(False)))
        landed = connected & answered
        now = F.struct(
            F.when(~connected, F.lit("connect_timeout")).when(~answered, F.lit("read_timeout")).otherwise(F.lit("landed")).alias("outcome"),
            F.when(landed, answer["status"]).alias("status"),
            F.when(landed, answer["body"]).alias("body"),
            F.when(landed, so_far["waited_ms"] + answer["connect_ms"] + answer["read_ms"]).otherwise(F.lit(0)).cast("bigint").alias("waited_ms"),
            F.coalesce(landed & follow & answer["status"].between(300, 399) & named, F.lit(False)).alias("open"),
        )
        return F.when(so_far["open"], now).otherwise(so_far)

    return F.aggregate(F.coalesce(answers, F.from_json(F.lit("[]"), ANSWERS)), start, step)


def poll_recorded(exchanges: DataFrame, targets: DataFrame) -> DataFrame:
    """What the poller makes of recorded exchanges: ``exchange_id, target_id, url, outcome, status, fetched_at, body``.

    A request is ``not_polled`` if its target is unknown or switched off, or if it isn't due, at a multiple of the target's period. Its
    answers are taken in order: a connection or a response that is later than the target's limit, or never comes, ends it as
    ``connect_timeout`` or ``read_timeout``. A redirect that names an address goes on to the next answer where the target
    follows redirects. The last answer taken has ``landed``, whatever its status, after all waits.
    """
    set_up = targets.where("enabled").select(F.col("target_id").alias("of"), "period_s", "connect_timeout_s", "read_timeout_s", "follow_redirects")
    due = F.coalesce(F.pmod(F.unix_micros("requested_at"), F.col("period_s").cast("bigint") * 1_000_000) == 0, F.lit(False))
    asked = exchanges.join(set_up, F.col("target_id") == F.col("of"), "left").withColumn("due", due)
    walked = parse_once(asked, "_a", F.when(F.col("due"), _answered(F.col("answers"), F.col("connect_timeout_s"), F.col("read_timeout_s"), F.col("follow_redirects"))))
    landed = F.col("_a.outcome") == "landed"
    fetched = F.timestamp_micros(F.unix_micros("requested_at") + F.col("_a.waited_ms") * 1000)
    return walked.select(
        "exchange_id", "target_id", "url", F.coalesce("_a.outcome", F.lit("not_polled")).alias("outcome"),
        "_a.status", F.when(landed, fetched).alias("fetched_at"), "_a.body",
    )
