"""The four feeds by name, each with its normaliser, stored columns and entity key."""

from __future__ import annotations

from cityflow.operators.counters import COUNTERS
from cityflow.operators.normalise import FeedSpec
from cityflow.operators.parking import PARKING
from cityflow.operators.stations import STATIONS, STATIONS_SOURCE_TIME
from cityflow.operators.traffic import TRAFFIC

FEEDS: dict[str, FeedSpec] = {
    "stations": STATIONS,
    "counters": COUNTERS,
    "parking": PARKING,
    "traffic": TRAFFIC,
}

ALL_SPECS: dict[str, FeedSpec] = {**FEEDS, "stations_source_time": STATIONS_SOURCE_TIME}
