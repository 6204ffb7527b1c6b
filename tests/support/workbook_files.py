"""Helpers for building small .xlsx files."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

from rosterlens.schema import SHEET_COLUMNS, SHEET_HEADERS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
_RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date format, 2 a custom date format, and 3 a number format containing date pattern letters.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}>
<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0.00&quot; deg&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


@dataclass(frozen=True)
class RawCell:
    """A cell specified by its raw XML attributes and content."""

    attributes: str
    content: str = ""


def build_roster_workbook(
    sites: Sequence[dict],
    columns: Sequence[str] = SHEET_COLUMNS,
    from_1904: bool = False,
) -> bytes:
    """Build a workbook with a header row followed by one row per site."""
    header = [SHEET_HEADERS[name] for name in columns]
    return build_workbook(
        [header, *[[site.get(name) for name in columns] for site in sites]], from_1904
    )


def make_download_row(
    workbook_id: int,
    file_bytes: bytes | None,
    file_name: str = "roster.xlsx",
    day: int = 1,
) -> dict:
    """Return a row of the ``workbooks`` table describing one download."""
    return {
        "workbook_id": workbook_id,
        "file_name": file_name,
        "downloaded_at": datetime(2025, 10, day),
        "file_bytes": file_bytes,
    }


def build_workbook(rows: Sequence[Sequence], from_1904: bool = False) -> bytes:
    """Build a workbook with the rows in its first tab, which is stored as the second sheet. ``None`` omits a cell."""
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings: dict[str, int] = {}

    def render_cell(value, address: str) -> str:
        if isinstance(value, str):
            value = RawCell(
                't="s"',
                f"<v>{shared_strings.setdefault(value, len(shared_strings))}</v>",
            )
        elif isinstance(value, datetime):
            value = RawCell('s="1"', f"<v>{(value - epoch) / timedelta(days=1)}</v>")
        elif not isinstance(value, RawCell):
            value = RawCell("", f"<v>{value}</v>")
        return f'<c r="{address}" {value.attributes}>{value.content}</c>'

    def render_row(values: Sequence, row_number: int) -> str:
        cells = [
            render_cell(value, f"{_column_letters(i)}{row_number}")
            for i, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>' if cells else ""

    rows_xml = "".join(
        render_row(values, row_number)
        for row_number, values in enumerate(rows, start=1)
    )
    shared_strings_xml = "".join(
        f"<si><t>{escape(text, {chr(13): '&#13;'})}</t></si>" for text in shared_strings
    )
    parts = {
        "_rels/.rels": _links({"book": ("officeDocument", "xl/workbook.xml")}),
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_URI}"><workbookPr date1904="{int(from_1904)}"/><sheets>'
        '<sheet name="Roster" sheetId="2" r:id="roster"/><sheet name="Lists" sheetId="1" r:id="lists"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _links(
            {
                "lists": ("worksheet", "worksheets/sheet1.xml"),
                "roster": ("worksheet", "/xl/worksheets/sheet2.xml"),
                "looks": ("styles", "styles.xml"),
                "texts": ("sharedStrings", "sharedStrings.xml"),
            }
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{render_row([1], 1)}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _links(relationships: dict[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f"<Relationships {_PACKAGE_XMLNS}>{entries}</Relationships>"


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
