"""Shared shape of the four feed normalisers.

A normaliser parses each message once into a wide frame holding the record
fields, the raw texts kept for export, and ``reason``: null when the message
is accepted, else a short text naming the first failed rule. ``accepted`` and
``rejected`` then split that one frame, so in batch and in each micro-batch a
message is parsed once and lands in exactly one of the two outputs.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityflow.functions.time import utc_date

ENVELOPE = ("seq", "ingest_ts", "value")
REJECT_COLUMNS = ("seq", "ingest_ts", "value", "reason")


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is parsed, which columns it stores and which entity key it has."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    record_columns: tuple[str, ...]
    kept_texts: tuple[str, ...]
    key: str

    @property
    def stored_columns(self) -> tuple[str, ...]:
        """Record columns plus raw texts the exports need."""
        return self.record_columns + self.kept_texts


def accepted(parsed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Accepted rows of a parsed frame, projected to ``columns``."""
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    """Rejected rows of a parsed frame: the envelope copied, plus the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def both_outputs(parsed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Accepted records and rejects in one frame, told apart by ``kind`` ('stored' or 'quarantine').

    ``date`` is the UTC date of ``timestamp`` for stored rows and of
    ``ingest_ts`` for quarantined ones. Record fields are null on quarantine
    rows and the raw ``value`` is kept only there, so one pass over the input
    writes both tables (partitioned by ``kind`` and ``date``) with no cache.
    """
    ok = F.col("reason").isNull()
    fields = [F.col(c) if c == "seq" else F.when(ok, F.col(c)).alias(c) for c in spec.stored_columns]
    return parsed.select(
        *fields,
        F.col("ingest_ts"),
        F.when(~ok, F.col("value")).alias("value"),
        F.col("reason"),
        F.when(ok, F.lit("stored")).otherwise(F.lit("quarantine")).alias("kind"),
        F.when(ok, utc_date(F.col("timestamp"))).otherwise(utc_date(F.col("ingest_ts"))).alias("date"),
    )


def envelope(messages: DataFrame) -> DataFrame:
    """Project any message source to the ``(seq, ingest_ts, value)`` envelope."""
    return messages.select(
        "seq", F.col("ingest_ts").cast("timestamp"), F.col("value").cast("string")
    )
