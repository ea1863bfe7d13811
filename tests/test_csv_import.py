"""Demand CSV files as spreadsheets write them. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from banqueteer.sources.csv import load_demand_csv, write_staging

LOADED = dt.datetime(2025, 10, 1, 9, 0)


def _load(spark, folder, **files: bytes) -> dict:
    for name, content in files.items():
        (folder / f"{name}.csv").write_bytes(content)
    rows = load_demand_csv(spark, str(folder), 1, LOADED).collect()
    return {(r.source_file.rsplit("/", 1)[1][:-4], r.line_no): r for r in rows}


def test_quoted_header_byte_order_mark_and_reordered_columns(spark, tmp_path):
    got = _load(
        spark, tmp_path,
        quoted=b'"hotel_code","Event_Name" ,"priority"\r\nBLR3,"Gala, ""big"" one",7\r\n',
        marked="﻿hotel_code,event_name\nGUR,Fête\n".encode(),
        turned=b"priority,event_name,hotel_code\n\n3,Expo,KUM\n",
    )
    assert {k: (r.hotel_code, r.event_name, r.priority) for k, r in got.items()} == {
        ("quoted", 2): ("BLR3", 'Gala, "big" one', "7"),
        ("marked", 2): ("GUR", "Fête", None),
        ("turned", 3): ("KUM", "Expo", "3"),
    }


def test_line_breaks_inside_fields_keep_one_record(spark, tmp_path):
    got = _load(
        spark, tmp_path,
        broken=b'hotel_code,notes,event_name\nBLR3,"first\nsecond, ""x""\n\nlast",Gala\nGUR,5" pipe,Expo\nKUM,"",Fair\n',
        plain=b'hotel_code,notes\nBLR3,a 12" screen\nGUR,b\n',
    )
    assert {k: (r.hotel_code, r.notes, r.event_name) for k, r in got.items()} == {
        ("broken", 2): ("BLR3", 'first\nsecond, "x"\n\nlast', "Gala"),
        ("broken", 6): ("GUR", '5" pipe', "Expo"),
        ("broken", 7): ("KUM", "", "Fair"),
        ("plain", 2): ("BLR3", 'a 12" screen', None),
        ("plain", 3): ("GUR", "b", None),
    }


def test_headers_of_any_width(spark, tmp_path):
    extra = ",".join(f"x{i}" for i in range(40))
    got = _load(spark, tmp_path, wide=f"{extra},hotel_code\n{extra},BLR3\n".encode())
    assert got["wide", 2].hotel_code == "BLR3"


def test_long_files_are_split_and_keep_their_line_numbers(spark, tmp_path):
    body = "".join(f"BLR3,{n}\n" for n in range(2, 5_002))
    (tmp_path / "long.csv").write_text("hotel_code,priority\n" + body)
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "4096")
    try:
        rows = load_demand_csv(spark, str(tmp_path), 1, LOADED)
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 1
        assert sorted((r.line_no, r.priority) for r in rows.collect()) == [(n, str(n)) for n in range(2, 5_002)]
    finally:
        spark.conf.set(name, before)


def test_staging_is_appended_but_never_replaced_by_its_own_rows(spark, tmp_path):
    table = str(tmp_path / "staging")
    rows = spark.range(3)
    write_staging(rows, table, reset=True)
    write_staging(rows, table, reset=False)
    stored = spark.read.parquet(table)
    assert stored.count() == 6
    with pytest.raises(ValueError):
        write_staging(stored.limit(1), table, reset=True)
    assert spark.read.parquet(table).count() == 6
