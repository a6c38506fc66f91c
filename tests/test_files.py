"""File jobs on small folders built by the tests: listings, sync, copies, staged loads,
workbooks and streaming arrivals."""

import datetime as dt
import gzip
import io
import os
import uuid
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tripforge.operators import manifest
from tripforge.plans import tables
from tripforge.schema import HEADER, TRIP_SCHEMA
from tripforge.sources.staged import merged_columns, read_footers, validate_files
from tripforge.streaming import ingest

T = dt.datetime


def _run(scratch, name):
    path = os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")
    os.makedirs(path)
    return path


def _file(path, data=b"x", modified=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    if modified is not None:
        ts = modified.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))


# A saved listing made up for the test: folder lines, an empty line, spaces in names.
LISTING = [
    "2020-01-06 09:00:00       1200 14JourneyDataExtractW14.csv",
    "2020-01-13 09:00:00       1300 15 Journey Data Extract W15.csv",
    "2020-01-20 09:00:00        900 16JourneyDataExtractW16.xlsx",
    "2020-01-27 09:00:00 3000000000 archive.csv.zip",
    "2020-02-03 09:00:00         10 17JourneyDataExtractW17.CSV",
    "                           PRE archive/",
    "",
]


def test_listing_parse_suffix_and_sequence(spark):
    lines = spark.createDataFrame([(x,) for x in LISTING], "line string")
    parsed = manifest.parse_listing(lines)
    rows = parsed.orderBy("modified").collect()
    assert [r["key"] for r in rows][:2] == ["14JourneyDataExtractW14.csv", "15 Journey Data Extract W15.csv"]
    assert rows[3]["size"] == 3000000000 and rows[0]["modified"] == T(2020, 1, 6, 9)
    kept = manifest.filter_suffix(parsed).collect()
    assert sorted(r["key"] for r in kept) == sorted(r["key"] for r in rows[:3])
    selected = manifest.filter_sequence_range(parsed, 14, 17, prefix="usage-stats/").collect()
    assert sorted(r["seq"] for r in selected) == [14, 15]


def _parquet_bytes(table, row_group_size=None):
    sink = io.BytesIO()
    pq.write_table(table, sink, row_group_size=row_group_size)
    return sink.getvalue()


def _trip_table(n=4, names=None, duration=None):
    names = names or HEADER
    cols = {
        "Rental Id": pa.array(range(n), pa.int32()),
        "Duration": duration if duration is not None else pa.array([60.0] * n),
        "Bike Id": pa.array([7] * n, pa.int32()),
        "End Date": pa.array([T(2020, 1, 1, 10)] * n, pa.timestamp("us", tz="UTC")),
        "EndStation Id": pa.array([1] * n, pa.int32()),
        "EndStation Name": pa.array(["A"] * n),
        "Start Date": pa.array([T(2020, 1, 1, 9)] * n, pa.timestamp("us", tz="UTC")),
        "StartStation Id": pa.array([2] * n, pa.int32()),
        "StartStation Name": pa.array(["B"] * n),
    }
    arrays, fields = [], []
    for src, dst in zip(HEADER, names):
        if dst is None:
            continue
        arrays.append(cols[src])
        fields.append(dst)
    return pa.table(arrays, names=fields)


def test_staged_files_load_by_exact_name_and_skip_whole_files(spark, scratch):
    run = _run(scratch, "staged")
    good = _parquet_bytes(_trip_table())
    damaged = bytearray(_parquet_bytes(_trip_table(20000), row_group_size=10000))
    meta = pq.ParquetFile(io.BytesIO(bytes(damaged))).metadata
    offset = meta.row_group(1).column(0).data_page_offset
    damaged[offset:offset + 64] = os.urandom(64)
    lower = [h if h != "Bike Id" else "bike id" for h in HEADER]
    staged = {
        "exact.parquet": good,
        "reversed.parquet": _parquet_bytes(_trip_table().select(list(reversed(HEADER)))),
        "extra.parquet": _parquet_bytes(_trip_table().append_column("Note", pa.array(["n"] * 4))),
        "no_bike.parquet": _parquet_bytes(_trip_table(names=[h if h != "Bike Id" else None for h in HEADER])),
        "lower.parquet": _parquet_bytes(_trip_table(names=lower)),
        "text_duration.parquet": _parquet_bytes(_trip_table(duration=pa.array(["1", "2", "n/a", "4"]))),
        "not_parquet.parquet": b"Rental Id,Duration\n1,600\n",
        "damaged.parquet": bytes(damaged),
    }
    for name, data in staged.items():
        _file(os.path.join(run, "stage", name), data)
    files = spark.createDataFrame(
        [(n, os.path.join(run, "stage", n)) for n in staged], "key string, path string"
    )
    status = {r["key"]: r for r in validate_files(spark, files, os.path.join(run, "checked")).collect()}
    assert {k for k, r in status.items() if r["status"] == "skipped"} == {
        "text_duration.parquet", "not_parquet.parquet", "damaged.parquet"
    }
    assert status["exact.parquet"]["schema_matches"] and not status["reversed.parquet"]["schema_matches"]
    assert status["damaged.parquet"]["schema_matches"]
    for attempt in ("a", "b"):
        _status, table = tables.load_serving_table(
            spark, files, os.path.join(run, f"status_{attempt}"), os.path.join(run, f"table_{attempt}")
        )
        assert table.count() == 20
    assert table.where(F.col("`Bike Id`").isNull()).count() == 8
    assert table.schema == TRIP_SCHEMA


def _sheet_xml(rows):
    out = ['<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>']
    for i, row in enumerate(rows, start=1):
        out.append(f'<row r="{i}">')
        for j, v in enumerate(row):
            ref = f"{chr(65 + j)}{i}"
            if v is None:
                continue
            if isinstance(v, tuple):
                out.append(f'<c r="{ref}" t="s"><v>{v[0]}</v></c>')
            elif isinstance(v, str):
                out.append(f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>')
            else:
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def _workbook():
    shared = list(HEADER) + ["Mill Lane, East"]
    header = [(i,) for i in range(9)]
    rows = [
        header,
        [1, 600, 11, 42038.5, 2, (9,), 42038.49306, 1, "Oak Square, West"],
        [2, 330, 12, 42038.25, None, "Queen's Dock", 42038.2, 2, (9,)],
    ]
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="Trips" sheetId="1" r:id="rId1"/><sheet name="Other" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/><Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", _sheet_xml(rows))
        z.writestr("xl/worksheets/sheet2.xml", _sheet_xml([["ignored"]]))
    return buf.getvalue()


def _extract(folder, name, lines):
    text = ",".join(HEADER) + "\n" + "".join(",".join(line) + "\n" for line in lines)
    _file(os.path.join(folder, name), text.encode())


def test_streaming_arrivals_and_restart(spark, scratch):
    run = _run(scratch, "stream")
    arrivals, out, ckpt = os.path.join(run, "in"), os.path.join(run, "out"), os.path.join(run, "ckpt")
    os.makedirs(arrivals)
    a = [("1", "60", "7", "01/01/2016 10:01", "1", "X", "01/01/2016 10:00", "2", "Y")] * 2
    b = [("2", "60", "7", "01/02/2016 10:01", "1", "X", "01/03/2015 10:00", "2", "Y")]
    _extract(arrivals, "a.csv", a)
    assert ingest.incremental_ingest(spark, arrivals, out, ckpt).count() == 2
    assert ingest.incremental_ingest(spark, arrivals, out, ckpt).count() == 2
    _extract(arrivals, "b.csv", b)
    assert ingest.incremental_ingest(spark, arrivals, out, ckpt).count() == 3
    _extract(arrivals, "a.csv", a + a)  # rewritten after it was read: not read again
    assert ingest.incremental_ingest(spark, arrivals, out, ckpt).count() == 3
    monthly_out, monthly_ckpt = os.path.join(run, "m"), os.path.join(run, "mc")
    got = ingest.streaming_monthly_usage(spark, arrivals, monthly_out, monthly_ckpt)
    months = {r["month"]: r["trips"] for r in got.collect()}
    assert months == {dt.date(2016, 1, 1): 4, dt.date(2015, 3, 1): 1}


@pytest.mark.parametrize("key,base,suffix", [("a/b/archive.csv.zip", "archive.csv.zip", ".zip"), ("u/", "", ""), ("x/.hidden", ".hidden", ""), ("f.CSV", "f.CSV", ".CSV")])
def test_path_parts(spark, key, base, suffix):
    from tripforge.functions.strings import base_name, last_suffix

    r = spark.createDataFrame([(key,)], "key string").select(base_name("key").alias("b"), last_suffix("key").alias("s")).first()
    assert (r["b"], r["s"]) == (base, suffix)


def test_staged_columns_describe_accepted_files(spark, scratch):
    run = _run(scratch, "staged-cols")
    _file(os.path.join(run, "a.parquet"), _parquet_bytes(_trip_table()))
    _file(os.path.join(run, "b.parquet"), _parquet_bytes(_trip_table().append_column("Note", pa.array(["n"] * 4))))
    files = spark.createDataFrame([(n, os.path.join(run, n)) for n in ("a.parquet", "b.parquet")], "key string, path string")
    status, table = tables.load_serving_table(spark, files, os.path.join(run, "st"), os.path.join(run, "tbl"))
    cols = {r["column_name"]: (r["order_id"], r["files"]) for r in merged_columns(status).collect()}
    assert cols["Rental Id"] == (0, 2) and cols["Note"] == (9, 1)
    assert spark.table(tables.STAGE_VIEW).count() == 8 and table.count() == 8


def test_backlog_in_small_batches_gives_every_line_once(spark, scratch):
    run = _run(scratch, "stream-batches")
    arrivals = os.path.join(run, "in")
    os.makedirs(arrivals)
    for i in range(3):
        _extract(arrivals, f"{i}.csv", [(str(i), "60", "7", "01/01/2016 10:01", "1", "X", "01/01/2016 10:00", "2", "Y")] * (i + 1))
    out = ingest.incremental_ingest(
        spark, arrivals, os.path.join(run, "out"), os.path.join(run, "ckpt"), max_files_per_trigger=1
    )
    assert sorted(r["Rental Id"] for r in out.collect()) == [0, 1, 1, 2, 2, 2]
    monthly = ingest.streaming_monthly_usage(
        spark, arrivals, os.path.join(run, "m"), os.path.join(run, "mc"), max_files_per_trigger=1
    )
    assert [(r["month"], r["trips"]) for r in monthly.collect()] == [(dt.date(2016, 1, 1), 6)]


def test_locations_of_object_stores():
    from tripforge.sources.locations import file_system

    filesystem, path = file_system("s3a://bucket/folder/a.csv?region=eu-west-1")
    assert (filesystem.type_name, path) == ("s3", "bucket/folder/a.csv")
    assert file_system("file:/data/a b[1].csv")[1] == "/data/a b[1].csv"


def test_old_and_nested_extracts_are_ingested(spark, scratch):
    run = _run(scratch, "ages")
    line = ",".join(HEADER) + "\n1,60,7,03/02/2015 07:10,2,B,03/02/2015 07:05,1,A\n"
    for name, age in (("new.csv", 0), ("old.csv", 30), ("deeper/nested.csv", 60)):
        _file(os.path.join(run, "in", name), line.encode(), T.now() - dt.timedelta(days=age))
    once = {"max_files_per_trigger": 1}
    out = ingest.incremental_ingest(spark, os.path.join(run, "in"), os.path.join(run, "out"), os.path.join(run, "log"), **once)
    assert out.count() == 3


def test_monthly_usage_before_any_file(spark, scratch):
    run = _run(scratch, "nothing")
    os.makedirs(os.path.join(run, "in"))
    out = ingest.streaming_monthly_usage(spark, os.path.join(run, "in"), os.path.join(run, "out"), os.path.join(run, "log"))
    assert out.count() == 0 and out.columns == ["month", "trips", "total_duration"]


def test_table_load_survives_odd_files(spark, scratch):
    run = _run(scratch, "odd-files")
    files = {
        "good": pa.table({"Rental Id": pa.array([1], pa.int32())}),
        "twice": pa.table({"Bike Id": pa.array([2], pa.int32()), "bike id": pa.array([3], pa.int32())}),
        "nanoseconds": pa.table({"Start Date": pa.array([1], pa.timestamp("ns", tz="UTC"))}),
        "extra": pa.table({"Rental Id": pa.array([4], pa.int32()), "odd": pa.array([1], pa.time64("ns"))}),
        "hexadecimal": pa.table({"Bike Id": ["0x10"]}),
    }
    for name, table in files.items():
        pq.write_table(table, os.path.join(run, f"{name}.parquet"), version="2.6")
    listed = spark.createDataFrame([(name, os.path.join(run, f"{name}.parquet")) for name in files], "key string, path string")
    status, table = tables.load_serving_table(spark, listed, os.path.join(run, "status"), os.path.join(run, "table"), "odd_files_table")
    found = {r["key"]: r["status"] for r in status.collect()}
    assert found == {"good": "loaded", "twice": "loaded", "nanoseconds": "loaded", "extra": "loaded", "hexadecimal": "skipped"}
    assert {(r["Rental Id"], r["Bike Id"], r["Start Date"]) for r in table.collect()} == {(1, None, None), (None, 2, None), (4, None, None), (None, None, T(1970, 1, 1))}


def test_required_columns_do_not_match_the_contract(spark, scratch):
    run = _run(scratch, "required")
    fields = [pa.field(h, pa.int32(), nullable=False) for h in HEADER[:1]]
    pq.write_table(pa.table([pa.array([1], pa.int32())], schema=pa.schema(fields)), os.path.join(run, "a.parquet"))
    listed = spark.createDataFrame([("a", os.path.join(run, "a.parquet"))], "key string, path string")
    assert "nullable False" in read_footers(spark, listed).first()["schema_difference"]
