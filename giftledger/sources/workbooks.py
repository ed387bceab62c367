"""Spreadsheet exports (.xlsx) as bronze invoice lines.

Spark has no workbook source, so workbooks are read as binary files (one row per file,
``spark.read.format("binaryFile")`` or a table of the same shape) and decoded on the
executors with ``mapInArrow``.  A workbook is one zip package and cannot be split, so
the work spreads by file.  Sheet rows are parsed as a stream and emitted in bounded
Arrow batches, so a large workbook never sits in memory as Python objects.

Decoding rules: only the first sheet counts; its first row is the header, and columns
are matched by header name.  Omitted or blank cells are NULL; text keeps padding and
case; a number in a text column becomes its shortest decimal form; InvoiceDate is the
serial date of the workbook's date system (1900 or 1904), rounded to the second.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from giftledger.schemas import BRONZE, BRONZE_COLUMNS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)")
_TEXT_COLUMNS = {"InvoiceNo", "StockCode", "Description", "Country"}
_BATCH_ROWS = 8192

# Day zero of the two spreadsheet date systems.  In the 1900 system serials below 61
# count from 1899-12-31, because the system counts a 29 February 1900 that never was.
_EPOCH_1900 = _dt.datetime(1899, 12, 30)
_EPOCH_1900_EARLY = _dt.datetime(1899, 12, 31)
_EPOCH_1904 = _dt.datetime(1904, 1, 1)

# What decoding emits per input file: line rows, one status row, and, for unreadable
# files, one quarantine row.
RECORD_LINE = "line"
RECORD_STATUS = "status"
RECORD_QUARANTINE = "quarantine"

DECODED = StructType(
    [
        StructField("record", StringType()),
        StructField("source_path", StringType()),
        *BRONZE.fields,
        StructField("status", StringType()),
        StructField("reason", StringType()),
        StructField("date_system", IntegerType()),
        StructField("data_rows", LongType()),
        StructField("length", LongType()),
    ]
)
_ARROW = pa.schema(
    [
        ("record", pa.string()),
        ("source_path", pa.string()),
        ("InvoiceNo", pa.string()),
        ("StockCode", pa.string()),
        ("Description", pa.string()),
        ("Quantity", pa.int64()),
        ("InvoiceDate", pa.timestamp("us")),
        ("UnitPrice", pa.float64()),
        ("CustomerID", pa.float64()),
        ("Country", pa.string()),
        ("status", pa.string()),
        ("reason", pa.string()),
        ("date_system", pa.int32()),
        ("data_rows", pa.int64()),
        ("length", pa.int64()),
    ]
)


class UnreadableWorkbook(Exception):
    """The content is not a readable workbook; the message is a short reason."""


def _column_index(ref: str | None, fallback: int) -> int:
    if not ref:
        return fallback
    letters = _CELL_REF.match(ref)
    if not letters:
        return fallback
    n = 0
    for ch in letters.group(1):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def number_text(raw: str) -> str:
    """Shortest decimal form of a numeric cell: 1000123, not 1000123.0; 0.00001, not 1e-05."""
    value = float(raw)
    if value != value or value in (float("inf"), float("-inf")):
        return raw
    if value.is_integer():
        return str(int(value))
    return format(Decimal(repr(value)), "f")


def serial_to_timestamp(serial: float, date1904: bool) -> _dt.datetime:
    """A spreadsheet serial date as a zoneless timestamp, rounded to the nearest second."""
    seconds = round(serial * 86400.0)
    if date1904:
        epoch = _EPOCH_1904
    else:
        epoch = _EPOCH_1900 if serial >= 61 else _EPOCH_1900_EARLY
    return epoch + _dt.timedelta(seconds=seconds)


def _text_of(elem) -> str:
    """Concatenated text of an <si> or <is> element (plain or rich-text runs)."""
    parts = []
    for t in elem.iter(f"{_MAIN}t"):
        parts.append(t.text or "")
    return "".join(parts)


def _open_package(content: bytes) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError, OSError) as err:
        raise UnreadableWorkbook("not a zip package") from err


def _read_part(z: zipfile.ZipFile, name: str, what: str) -> bytes:
    try:
        return z.read(name)
    except KeyError as err:
        raise UnreadableWorkbook(f"missing {what}") from err
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError) as err:
        raise UnreadableWorkbook(f"damaged {what}") from err


def _parse(data: bytes, what: str):
    try:
        return ElementTree.fromstring(data)
    except ElementTree.ParseError as err:
        raise UnreadableWorkbook(f"malformed {what}") from err


def _layout(z: zipfile.ZipFile) -> tuple[str, bool, list[str]]:
    """First sheet's part name, the 1904 flag and the shared strings of a package."""
    workbook = _parse(_read_part(z, "xl/workbook.xml", "workbook part"), "workbook part")
    pr = workbook.find(f"{_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904", "").lower() in ("1", "true")
    sheets = workbook.find(f"{_MAIN}sheets")
    first = None if sheets is None else sheets.find(f"{_MAIN}sheet")
    if first is None:
        raise UnreadableWorkbook("missing first sheet")
    rel_id = first.get(f"{_REL}id")
    rels = _parse(_read_part(z, "xl/_rels/workbook.xml.rels", "workbook relationships"), "workbook relationships")
    targets = {r.get("Id"): r.get("Target", "") for r in rels.iter(f"{_PKG_REL}Relationship")}
    kinds = {r.get("Type", "").rsplit("/", 1)[-1]: r.get("Target", "") for r in rels.iter(f"{_PKG_REL}Relationship")}
    if rel_id not in targets:
        raise UnreadableWorkbook("missing first sheet")

    def resolve(target: str) -> str:
        return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))

    sheet = resolve(targets[rel_id])
    if sheet not in z.namelist():
        raise UnreadableWorkbook("missing first sheet")
    if "sharedStrings" not in kinds:
        raise UnreadableWorkbook("missing shared strings")
    sst = _parse(_read_part(z, resolve(kinds["sharedStrings"]), "shared strings"), "shared strings")
    strings = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
    return sheet, date1904, strings


def _sheet_rows(z: zipfile.ZipFile, sheet: str, strings: list[str]) -> Iterator[dict[int, tuple[str, str]]]:
    """Rows of a sheet as {column index: (kind, raw)}; kind is 'text' or 'number'."""
    try:
        stream = z.open(sheet)
        for _, elem in ElementTree.iterparse(stream, events=("end",)):
            if elem.tag != f"{_MAIN}row":
                continue
            cells: dict[int, tuple[str, str]] = {}
            for pos, c in enumerate(elem.iter(f"{_MAIN}c")):
                kind = c.get("t", "n")
                idx = _column_index(c.get("r"), pos)
                if kind == "inlineStr":
                    is_elem = c.find(f"{_MAIN}is")
                    if is_elem is not None:
                        cells[idx] = ("text", _text_of(is_elem))
                    continue
                v = c.find(f"{_MAIN}v")
                if v is None or v.text is None:
                    continue
                if kind == "s":
                    cells[idx] = ("text", strings[int(v.text)])
                elif kind in ("str", "e"):
                    cells[idx] = ("text", v.text)
                elif kind == "b":
                    cells[idx] = ("text", "TRUE" if v.text.strip() == "1" else "FALSE")
                else:
                    cells[idx] = ("number", v.text)
            elem.clear()
            yield cells
    except (ElementTree.ParseError, zipfile.BadZipFile, zlib.error, EOFError, OSError, IndexError, ValueError) as err:
        raise UnreadableWorkbook("damaged first sheet") from err


def _convert(column: str, cell: tuple[str, str] | None, date1904: bool):
    if cell is None:
        return None
    kind, raw = cell
    if column in _TEXT_COLUMNS:
        return raw if kind == "text" else number_text(raw)
    try:
        number = float(raw)
    except ValueError:
        return None
    if number != number or number in (float("inf"), float("-inf")):
        return None
    if column == "Quantity":
        return int(round(number))
    if column == "InvoiceDate":
        return serial_to_timestamp(number, date1904)
    return number


def _empty_lines() -> dict[str, list]:
    return {c: [] for c in BRONZE_COLUMNS}


def _batch(record: str, path: str, n: int, lines: dict[str, list] | None = None, **extra) -> pa.RecordBatch:
    arrays = []
    for field in _ARROW:
        name = field.name
        if name == "record":
            values = [record] * n
        elif name == "source_path":
            values = [path] * n
        elif lines is not None and name in lines:
            values = lines[name]
        else:
            values = [extra.get(name)] * n
        arrays.append(pa.array(values, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=_ARROW)


def decode_file(path: str, content: bytes, length: int | None) -> Iterator[pa.RecordBatch]:
    """Line batches of one workbook, then its status row (and a quarantine row if unreadable).

    A sheet can turn out damaged part way through, so a file's line batches are held
    until its sheet has parsed completely.  A sheet holds at most 1,048,576 rows, which
    bounds what one task holds; a damaged file emits no lines at all.
    """
    emitted = filled = 0
    lines = _empty_lines()
    ready: list[pa.RecordBatch] = []
    try:
        z = _open_package(content)
        sheet, date1904, strings = _layout(z)
        header: dict[int, str] | None = None
        for cells in _sheet_rows(z, sheet, strings):
            if header is None:
                header = {i: raw for i, (_, raw) in cells.items() if raw in BRONZE_COLUMNS}
                continue
            by_name = {name: cells.get(i) for i, name in header.items()}
            for column in BRONZE_COLUMNS:
                lines[column].append(_convert(column, by_name.get(column), date1904))
            emitted += 1
            filled += bool(cells)
            if len(lines["InvoiceNo"]) >= _BATCH_ROWS:
                ready.append(_batch(RECORD_LINE, path, len(lines["InvoiceNo"]), lines))
                lines = _empty_lines()
    except UnreadableWorkbook as err:
        reason = str(err)
        yield _batch(RECORD_STATUS, path, 1, status="unreadable", reason=reason, length=length)
        yield _batch(RECORD_QUARANTINE, path, 1, status="unreadable", reason=reason, length=length)
        return
    if lines["InvoiceNo"]:
        ready.append(_batch(RECORD_LINE, path, len(lines["InvoiceNo"]), lines))
    yield from ready
    yield _batch(
        RECORD_STATUS,
        path,
        1,
        status="ok" if emitted else "empty",
        date_system=1904 if date1904 else 1900,
        data_rows=filled,
        length=length,
    )


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cols = batch.to_pydict()
        for path, content, length in zip(cols["path"], cols["content"], cols["length"]):
            yield from decode_file(path, content, length)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode a binary-file listing (path, content, length) into line, status and quarantine records.

    A listing can be one small piece of a table, so its files are first spread over the
    session's shuffle partitions and decoded in parallel.
    """
    listing = files.select("path", "content", F.col("length").cast("long").alias("length"))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listing.repartition(tasks, "path").mapInArrow(_decode_partition, DECODED)


def lines_of(decoded: DataFrame, with_path: bool = False) -> DataFrame:
    """Line rows; only readable files have any."""
    cols = (["source_path"] if with_path else []) + BRONZE_COLUMNS
    return decoded.where(F.col("record") == RECORD_LINE).select(*cols)


def quarantine_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("record") == RECORD_QUARANTINE).select(
        F.col("source_path").alias("path"), "reason"
    )


def status_of(decoded: DataFrame) -> DataFrame:
    """One audit row per file: path, status, date_system, data_rows, length."""
    return decoded.where(F.col("record") == RECORD_STATUS).select(
        F.col("source_path").alias("path"), "status", "date_system", "data_rows", "length"
    )
