"""Workbook decoding: exact round trips of generated workbooks, strict and lenient loads, audit.
All rows and files here are made up for the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from giftledger.plans import ingest
from giftledger.schemas import BRONZE_COLUMNS
from giftledger.sources.tables import TableNotFound, read_current
from giftledger.sources.workbooks import number_text, serial_to_timestamp
from tests.helpers import as_bag
from tests.xlsx_writer import workbook_bytes

FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)

ROWS_A = [
    ["1001", "85123A", " WHITE HANGING HEART ", 6, dt.datetime(2020, 12, 1, 8, 26), 2.55, 17850.0, "United Kingdom"],
    ["C1002", "22633", "Tom & Jerry <mug>", -2, dt.datetime(2020, 12, 31, 23, 59), 1.85, 13047.0, " France"],
    ["1003", "POST", None, 1, dt.datetime(2021, 1, 1, 0, 1), 18.0, None, "Germany"],
    ["1003", "POST", None, 1, dt.datetime(2021, 1, 1, 0, 1), 18.0, None, "Germany"],
    ["1004", "22752", "Crème brûlée ", 12, dt.datetime(2021, 3, 4, 15, 30), 0.001, 100123.5, None],
]
ROWS_B = [
    ["2001", "10002", "INFLATABLE POLITICAL GLOBE\t", 48, dt.datetime(2021, 6, 30, 12, 0), 0.85, 12583.0, "Spain"],
    [None, "M", "Manual", 1, dt.datetime(2021, 7, 1, 9, 15), None, 14000.0, "Unspecified"],
]


def _listing(spark, files):
    now = dt.datetime(2021, 1, 1)
    return spark.createDataFrame([(p, now, len(c), c) for p, c in files], FILES)


def _expected(rows):
    return as_bag(tuple(r) for r in rows)


@pytest.fixture()
def good_files():
    return [
        ("in/a.xlsx", workbook_bytes(BRONZE_COLUMNS, ROWS_A, date1904=False, notes_sheet=True)),
        ("in/b.xlsx", workbook_bytes(BRONZE_COLUMNS, ROWS_B, date1904=True, inline=True)),
        ("in/empty.xlsx", workbook_bytes(BRONZE_COLUMNS, [])),
    ]


def test_numbers_in_text_columns_use_plain_decimals():
    assert number_text("1000123") == "1000123"
    assert number_text("1000123.0") == "1000123"
    assert number_text("1E+16") == "10000000000000000"
    assert number_text("1.5") == "1.5"
    assert number_text("1e-05") == "0.00001"
    assert number_text("0.1") == "0.1"


def test_serial_dates_both_systems():
    assert serial_to_timestamp(43819.4534722222, False) == dt.datetime(2019, 12, 20, 10, 53)
    assert serial_to_timestamp(1.5, True) == dt.datetime(1904, 1, 2, 12, 0)
    assert serial_to_timestamp(1.0, False) == dt.datetime(1900, 1, 1)


def test_strict_load_round_trips_rows(spark, scratch, good_files):
    got = ingest.ingest_workbooks(spark, _listing(spark, good_files), scratch)
    assert got.columns == BRONZE_COLUMNS
    assert dict(got.dtypes)["InvoiceDate"] == "timestamp_ntz"
    assert as_bag(got.collect()) == _expected(ROWS_A + ROWS_B)


def test_strict_load_fails_and_writes_nothing_on_a_corrupt_file(spark, scratch, good_files):
    broken = good_files + [("in/truncated.xlsx", good_files[0][1][:300])]
    with pytest.raises(ingest.UnreadableWorkbooks):
        ingest.ingest_workbooks(spark, _listing(spark, broken), scratch)
    with pytest.raises(TableNotFound):
        read_current(spark, scratch, "bronze")


def test_lenient_load_quarantines_and_reruns_replace(spark, scratch, good_files):
    files = good_files + [("in/junk.xlsx", b"not a workbook at all")]
    for _ in range(2):
        got = ingest.ingest_workbooks_lenient(spark, _listing(spark, files), scratch)
    rows = as_bag(r[1:] for r in got.collect())
    assert rows == _expected(ROWS_A + ROWS_B)
    paths = {r.source_path for r in got.collect()}
    assert paths == {"in/a.xlsx", "in/b.xlsx"}
    quarantine = [tuple(r) for r in read_current(spark, scratch, "workbook_quarantine").collect()]
    assert quarantine == [("in/junk.xlsx", "not a zip package")]


def test_audit(spark, scratch, good_files):
    files = good_files + [("in/junk.xlsx", b"PK\x03\x04 truncated")]
    got = {r.path: (r.status, r.date_system, r.data_rows) for r in ingest.audit_workbooks(
        spark, _listing(spark, files), scratch).collect()}
    assert got == {
        "in/a.xlsx": ("ok", 1900, 5),
        "in/b.xlsx": ("ok", 1904, 2),
        "in/empty.xlsx": ("empty", 1900, 0),
        "in/junk.xlsx": ("unreadable", None, None),
    }


def test_sheet_damaged_part_way_is_quarantined_without_rows(spark, scratch):
    good = workbook_bytes(BRONZE_COLUMNS, ROWS_A * 3000)
    src = zipfile.ZipFile(io.BytesIO(good))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as out:
        for name in src.namelist():
            data = src.read(name)
            if name == "xl/worksheets/sheet1.xml":
                data = data[: len(data) // 2] + b"<row><c><<broken"
            out.writestr(name, data)
    files = [("in/broken.xlsx", buf.getvalue()), ("in/a.xlsx", workbook_bytes(BRONZE_COLUMNS, ROWS_A))]
    got = ingest.ingest_workbooks_lenient(spark, _listing(spark, files), scratch)
    assert {r.source_path for r in got.collect()} == {"in/a.xlsx"}
    quarantine = [tuple(r) for r in read_current(spark, scratch, "workbook_quarantine").collect()]
    assert quarantine == [("in/broken.xlsx", "damaged first sheet")]


def test_rows_of_blank_cells_stay(spark, scratch):
    rows = [ROWS_A[0], [None] * len(BRONZE_COLUMNS), ROWS_A[1]]
    got = ingest.ingest_workbooks(spark, _listing(spark, [("in/a.xlsx", workbook_bytes(BRONZE_COLUMNS, rows))]), scratch)
    assert as_bag(got.collect()) == _expected(rows)
