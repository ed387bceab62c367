"""A minimal .xlsx writer for tests, built on zipfile, covering the cell forms exports use."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from xml.sax.saxutils import escape

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def serial(ts: dt.datetime, date1904: bool) -> float:
    epoch = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    return (ts - epoch).total_seconds() / 86400.0


def workbook_bytes(
    header: list[str],
    rows: list[list],
    date1904: bool = False,
    inline: bool = False,
    notes_sheet: bool = False,
    numeric_text_columns: tuple[str, ...] = ("InvoiceNo", "StockCode"),
) -> bytes:
    """Cells: None is omitted; str is a shared (or inline) string, except all-digit values in
    ``numeric_text_columns``, which become numeric cells; datetime becomes a date serial."""
    strings: list[str] = []
    index: dict[str, int] = {}

    def sref(s: str) -> int:
        if s not in index:
            index[s] = len(strings)
            strings.append(s)
        return index[s]

    out = [f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData>']
    for r, row in enumerate([header] + rows, start=1):
        out.append(f'<row r="{r}">')
        for c, value in enumerate(row):
            ref = f"{_col(c)}{r}"
            name = header[c]
            if value is None:
                continue
            if isinstance(value, dt.datetime):
                out.append(f'<c r="{ref}" s="1"><v>{serial(value, date1904)!r}</v></c>')
            elif isinstance(value, str) and not (r > 1 and name in numeric_text_columns and value.isdigit()):
                if inline:
                    out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>')
                else:
                    out.append(f'<c r="{ref}" t="s"><v>{sref(value)}</v></c>')
            else:
                out.append(f'<c r="{ref}"><v>{value}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings)
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    sheets = '<sheet name="Lines" sheetId="1" r:id="rId1"/>'
    rels = (
        '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"'
        ' Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId8" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings"'
        ' Target="sharedStrings.xml"/>'
    )
    if notes_sheet:
        sheets += '<sheet name="Notes" sheetId="2" r:id="rId2"/>'
        rels += (
            '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
            'worksheet" Target="worksheets/sheet2.xml"/>'
        )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", f"<workbook {_NS} {_RNS}>{pr}<sheets>{sheets}</sheets></workbook>")
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", "".join(out))
        z.writestr("xl/sharedStrings.xml", f"<sst {_NS}>{sst}</sst>")
        if notes_sheet:
            z.writestr(
                "xl/worksheets/sheet2.xml",
                f'<worksheet {_NS}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c>'
                '<c r="B1"><v>1</v></c></row></sheetData></worksheet>',
            )
    return buf.getvalue()
