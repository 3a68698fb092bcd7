"""Landing files as found on disk: several files per partition, odd encodings, missing fields."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.batch import select_columns
from tarmac.plans.pipeline import Layout, LoadError, adopt_line_files, load
from tarmac.sources.tables import read_landing, read_raw

DS = dt.date(2024, 4, 1)


def _record(seq: int, number: str, **extra) -> dict:
    rec = {
        "ingest_seq": seq,
        "flight_date": "2024-04-01",
        "flight__number": number,
        "departure__scheduled": f"2024-04-01T{seq:02d}:00:00+00:00",
        "arrival__airport": "Almaty",
        "arrival__iata": "ALA",
    }
    rec.update(extra)
    return rec


def _write(path: str, records: list[dict], compress: bool = True) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    text = "".join(json.dumps(r) + "\n" for r in records).encode()
    with open(path, "wb") as f:
        f.write(gzip.compress(text) if compress else text)


def test_every_file_of_a_partition_is_read_and_absent_fields_are_null(spark, scratch):
    part = f"{scratch}/landing/origin=nqz/ds=2024-04-01"
    _write(f"{part}/part-a.json.gz", [_record(1, "0871"), _record(2, "0872")])
    _write(f"{part}/part-b.json.gz", [_record(3, "0873")])
    landing = read_landing(spark, f"{scratch}/landing")
    assert landing.count() == 3
    assert landing.where(F.col("airline__name").isNotNull()).count() == 0
    layout = Layout(f"{scratch}/root")
    load(spark, landing, layout, DS)
    assert sorted(r.flight_number for r in read_raw(spark, layout.raw).collect()) == [871, 872, 873]


def test_gzip_content_without_gz_name_fails_the_read(spark, scratch):
    part = f"{scratch}/landing/origin=nqz/ds=2024-04-01"
    _write(f"{part}/part-a.json", [_record(1, "0871")], compress=True)
    with pytest.raises(Exception):
        read_landing(spark, f"{scratch}/landing").count()


def test_missing_landing_partition_fails_the_load(spark, scratch):
    part = f"{scratch}/landing/origin=nqz/ds=2024-04-01"
    _write(f"{part}/part-a.json.gz", [_record(1, "0871")])
    landing = read_landing(spark, f"{scratch}/landing")
    with pytest.raises(LoadError, match="cit"):
        load(spark, landing, Layout(f"{scratch}/root"), DS, origins={"nqz", "cit"})


def test_a_required_column_absent_from_the_frame_fails_the_projection(spark):
    df = spark.createDataFrame([("nqz", DS, 1)], "origin string, ds date, ingest_seq bigint")
    with pytest.raises(ValueError, match="flight_date"):
        select_columns(df)


def _lines(seqs_and_numbers) -> list[dict]:
    """Records as the lines of a file hold them: without a sequence number."""
    return [{k: v for k, v in _record(*x).items() if k != "ingest_seq"} for x in seqs_and_numbers]


def test_adopted_files_are_ordered_by_name_and_line(spark, scratch):
    day = f"{scratch}/files/nqz/nqz_2024_04_01"
    _write(f"{day}/b.json.gz", _lines([(1, "0873"), (2, "0874")]))
    _write(f"{day}/a.json.gz", _lines([(1, "0871"), (3, "0875"), (1, "0872")]))
    _write(f"{scratch}/files/cit/cit_2024_04_01/a.json.gz", _lines([(5, "0001")]))
    layout = Layout(f"{scratch}/root")
    landing = adopt_line_files(spark, f"{scratch}/files", layout)
    found = {(r.origin, r.ingest_seq): r.flight__number for r in landing.where(F.col("ds") == F.lit(DS)).collect()}
    assert found == {("nqz", 0): "0871", ("nqz", 1): "0875", ("nqz", 2): "0872", ("nqz", 3): "0873", ("nqz", 4): "0874", ("cit", 0): "0001"}
    load(spark, landing, layout, DS)  # three records share the key of hour 1; the last line stays
    assert sorted(r.flight_number for r in read_raw(spark, layout.raw).collect()) == [1, 873, 874, 875]


def test_adopting_a_plain_file_read_in_blocks_keeps_its_line_order(spark, scratch):
    _write(f"{scratch}/files/nqz/nqz_2024_04_01/a.json", _lines([(1, str(i)) for i in range(500)]), compress=False)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        landing = adopt_line_files(spark, f"{scratch}/files", Layout(f"{scratch}/root"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted((r.ingest_seq, r.flight__number) for r in landing.collect()) == [(i, str(i)) for i in range(500)]


@pytest.mark.parametrize("folder, text", [("nqz/nqz_2024_04_01", "{broken"), ("nqz/other", "{}")])
def test_broken_lines_and_misplaced_files_fail_the_adoption(spark, scratch, folder, text):
    os.makedirs(f"{scratch}/files/{folder}")
    with open(f"{scratch}/files/{folder}/a.json", "w") as f:
        f.write(text + "\n")
    with pytest.raises(Exception):
        adopt_line_files(spark, f"{scratch}/files", Layout(f"{scratch}/root"))
