"""Declared schemas of the feed pages, the landing area, the raw history and the mart.

Reading with a declared schema (never inference) keeps the types stable from
day to day and lets Spark prune nested fields it does not need.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, L, D, DT, TS = StringType(), LongType(), DoubleType(), DateType(), TimestampType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    """A StructType of nullable fields."""
    return StructType([StructField(n, t, True) for n, t in fields])


def _strings(*names: str) -> list[tuple[str, DataType]]:
    return [(n, S) for n in names]


_AIRPORT = _strings("airport", "timezone", "iata", "icao", "terminal", "gate")
_TIMES = [("delay", D)] + _strings("scheduled", "estimated", "actual")

# One flight record of the feed, as nested in a page's data list.
RECORD_SCHEMA = struct(
    ("flight_date", S),
    ("flight_status", S),
    ("departure", struct(*_AIRPORT, *_TIMES)),
    ("arrival", struct(*_AIRPORT, ("baggage", S), *_TIMES)),
    ("airline", struct(*_strings("name", "iata", "icao"))),
    (
        "flight",
        struct(
            *_strings("number", "iata", "icao"),
            ("codeshared", struct(*_strings("airline_name", "airline_iata", "flight_number", "flight_iata"))),
        ),
    ),
)

# One saved response page of the flight feed.
PAGE_SCHEMA = struct(
    ("page_id", L),
    ("fetch_id", L),
    ("origin", S),
    ("ds", DT),
    ("requested_iata", S),
    ("fetched_at", TS),
    ("page_offset", L),
    ("pagination", struct(("limit", L), ("offset", L), ("count", L), ("total", L))),
    ("data", ArrayType(RECORD_SCHEMA, True)),
)

# Separator between parent and child names of flattened record fields.
FLAT_SEP = "__"

LANDING_KEYS = ("origin", "ds", "ingest_seq")


def flat_fields(schema: StructType, prefix: str = "") -> list[tuple[str, DataType]]:
    out: list[tuple[str, DataType]] = []
    for f in schema.fields:
        name = f"{prefix}{FLAT_SEP}{f.name}" if prefix else f.name
        if isinstance(f.dataType, StructType):
            out.extend(flat_fields(f.dataType, name))
        else:
            out.append((name, f.dataType))
    return out


# Every leaf of a record, flattened to parent__child names, in record order.
RECORD_LEAVES = tuple(flat_fields(RECORD_SCHEMA))

# The landed record: airport-day and arrival order, then every record leaf.
LANDED_SCHEMA = struct(("origin", S), ("ds", DT), ("ingest_seq", L), *RECORD_LEAVES)

# The 16 landed fields the loader reads, in the order the raw table keeps them.
LOAD_FIELDS = (
    "flight_date",
    "flight__number",
    "flight__iata",
    "departure__airport",
    "departure__iata",
    "departure__scheduled",
    "departure__actual",
    "departure__delay",
    "arrival__airport",
    "arrival__iata",
    "arrival__timezone",
    "arrival__scheduled",
    "arrival__actual",
    "arrival__delay",
    "airline__name",
    "airline__iata",
)

# The typed raw history. A load lists what it changed by airport and date; the folders on disk hold whole dates.
RAW_SCHEMA = struct(
    ("origin", S), ("flight_date", DT), ("flight_number", L), ("flight_iata", S),
    ("departure_airport", S), ("departure_iata", S), ("departure_scheduled", TS),
    ("departure_actual", TS), ("departure_delay", D), ("arrival_airport", S),
    ("arrival_iata", S), ("arrival_timezone", S), ("arrival_scheduled", TS),
    ("arrival_actual", TS), ("arrival_delay", D), ("airline_name", S), ("airline_iata", S),
    ("sched_date", DT),
)
RAW_COLUMNS = tuple(RAW_SCHEMA.fieldNames())
RAW_PARTITION = ("origin", "sched_date")
RAW_FOLDERS = ("sched_date",)

# The load key within one departure airport's history.
FLIGHT_KEY = ("departure_scheduled", "arrival_airport")
RAW_KEY = ("origin",) + FLIGHT_KEY

# Columns of the delay mart, in order.
MART_SCHEMA = struct(
    ("flight_date", DT), ("departure_airport", S), ("departure_scheduled", TS),
    ("departure_actual", TS), ("departure_delay", D), ("arrival_airport", S),
    ("arrival_iata", S), ("airline_name", S), ("hour", L), ("weekday", S),
    ("flight_destination_type", S),
)
MART_COLUMNS = tuple(MART_SCHEMA.fieldNames())

# Page size of the feed: a page with fewer records is the last one.
PAGE_SIZE = 100

# What a download made with the spare key asks for, in place of an airport's code.
SPARE_KEY = "BACKUP"
