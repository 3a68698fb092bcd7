"""Builders of small made-up landed records and response pages for tests."""

from __future__ import annotations

import datetime as dt

from tarmac.sources.schemas import LANDED_SCHEMA, PAGE_SCHEMA


def landed_row(origin: str, ds: dt.date, seq: int, **fields) -> dict:
    row = {name: None for name in LANDED_SCHEMA.fieldNames()}
    row.update(origin=origin, ds=ds, ingest_seq=seq)
    row.update(fields)
    return row


def landed_frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in LANDED_SCHEMA.fieldNames()) for r in rows], LANDED_SCHEMA)


def record(flight_date: str, number: str, scheduled: str, arrival: str = "Almaty", iata: str = "ALA", delay=None):
    return {
        "flight_date": flight_date,
        "flight_status": "scheduled",
        "departure": {"airport": "Astana", "iata": "NQZ", "scheduled": scheduled, "delay": delay},
        "arrival": {"airport": arrival, "iata": iata},
        "airline": {"name": "Air Test", "iata": "TT"},
        "flight": {"number": number, "iata": f"TT{number}"},
    }


def page(page_id, fetch_id, origin, ds, offset, records, total, fetched_at, requested=None, data_present=True):
    return {
        "page_id": page_id,
        "fetch_id": fetch_id,
        "origin": origin,
        "ds": ds,
        "requested_iata": requested or origin.upper(),
        "fetched_at": fetched_at,
        "page_offset": offset,
        "pagination": {"limit": 100, "offset": offset, "count": len(records), "total": total},
        "data": records if data_present else None,
    }


def pages_frame(spark, pages: list[dict]):
    def fill(struct_type, value):
        if value is None:
            return None
        out = []
        for f in struct_type.fields:
            v = value.get(f.name)
            if hasattr(f.dataType, "fields"):
                v = fill(f.dataType, v)
            elif f.dataType.typeName() == "array":
                v = None if v is None else [fill(f.dataType.elementType, x) for x in v]
            out.append(v)
        return tuple(out)

    return spark.createDataFrame([fill(PAGE_SCHEMA, p) for p in pages], PAGE_SCHEMA)
