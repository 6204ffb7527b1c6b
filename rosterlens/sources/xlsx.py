"""Extract cells from .xlsx bytes, the only step of a workbook scan that Spark has no built-in function for.

Each sheet is streamed twice. The first pass validates it and infers its column types, and the second yields its rows.
A corrupt file therefore yields no data rows, and memory holds the file and its shared strings but not the full sheet.

This module runs on executors and is pickled by value, so it imports nothing from the package.
"""

from __future__ import annotations

import io
import posixpath
import re
from array import array
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from functools import lru_cache, partial
from itertools import count
from xml.etree import ElementTree
from xml.parsers.expat import errors as xml_errors
from zipfile import ZipFile

import pyarrow as pa

# One-letter cell type codes.
EMPTY = "-"
TEXT = "t"
NUMBER = "n"
DATE = "d"
BOOLEAN = "b"

# From the Office Open XML standard: the maximum rows per sheet and the ids of the built-in date formats.
_MAX_ROWS = 1_048_576
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

_FORMAT_LITERAL_PATTERN = r'"[^"]*"|\[[^\]]*\]|[\\_*].'
_CHUNK_BYTES = 2**16
_BATCH_SIZE = 2**21
_STRING_CACHE_SIZE = 2**14

# Sheets with at most this much XML have their rows cached in memory to avoid parsing them twice.
_SMALL_SHEET_BYTES = 2**21

# Sheets with out-of-order rows are sorted in chunks of this many row numbers, with one pass per chunk.
_SORTED_ROWS = 2**15

Cell = tuple[str, str | None]
Row = dict[int, Cell]


class _Workbook:
    """Reader for a workbook's first sheet and the shared strings and styles that its cells reference.

    Dates are rounded to the nearest tick (``1 / ticks_per_second`` seconds).
    """

    def __init__(self, data: bytes, ticks_per_second: int):
        self._ticks_per_day = 86_400 * ticks_per_second
        self._tick = timedelta(seconds=1) / ticks_per_second
        self._zip = ZipFile(io.BytesIO(data))
        workbook_path = self._links("")["officeDocument"]
        workbook = self._xml(workbook_path)
        rels = self._links(workbook_path)
        first_sheet = workbook.find("{*}sheets/{*}sheet")
        self._sheet_path = rels[
            next(rel_id for name, rel_id in first_sheet.items() if name.endswith("}id"))
        ]
        self._tags = {
            name: workbook.tag.removesuffix("workbook") + name
            for name in ("v", "is", "r", "t")
        }
        self._from_1904 = any(
            item.get("date1904") in ("1", "true")
            for item in workbook.findall("{*}workbookPr")
        )
        self._shared_string = self._shared_strings(rels.get("sharedStrings"))
        self._date_styles = _date_styles(self._xml(rels.get("styles")))

    @property
    def sheet_bytes(self) -> int:
        """The uncompressed size of the sheet's XML."""
        return self._zip.getinfo(self._sheet_path).file_size

    def rows(self) -> Iterator[tuple[int, Row]]:
        """Yield the row number and cells, keyed by column number, of each non-empty row in file order."""
        row_number = 0
        column_numbers = _ColumnNumberCache()
        for row in self._children(self._sheet_path, "*/{*}sheetData"):
            row_number = int(row.get("r", row_number + 1))
            column = 0
            cells = {}
            if not 1 <= row_number <= _MAX_ROWS:
                raise ValueError(f"row {row_number} lies outside the sheet")
            for cell in row:
                column = (
                    column_numbers[cell.get("r", "").rstrip("0123456789")] or column + 1
                )
                if value := self._cell(cell):
                    cells[column] = value
            if cells:
                yield row_number, cells

    def _children(self, part: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Parse a part incrementally and yield an element's completed children without building the full tree."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._zip.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for children in document.findall(parent_path):
                    yield from children[:-1]
                # Prune the parent's siblings too, since they can be just as large (e.g. one hyperlink per row).
                for children in document.findall(
                    posixpath.join(posixpath.dirname(parent_path), "*")
                ):
                    del children[:-1]
        parser.close()
        yield from document.find(parent_path)

    def _cell(self, cell: ElementTree.Element) -> Cell | None:
        raw_value = cell.findtext(self._tags["v"])
        match cell.get("t", "n"):
            case "inlineStr" if (inline := cell.find(self._tags["is"])) is not None:
                return TEXT, self._text(inline)
            case "str" if raw_value is not None:
                return TEXT, raw_value
            case _ if not raw_value:
                return None
            case "s":
                return TEXT, self._shared_string(int(raw_value))
            case "n":
                return (
                    self._date(float(raw_value))
                    if cell.get("s", "0") in self._date_styles
                    else (NUMBER, raw_value)
                )
            case "d":
                timestamp = (
                    datetime.fromisoformat(raw_value).replace(tzinfo=None)
                    + self._tick / 2
                )
                return (
                    DATE,
                    (timestamp - (timestamp - datetime.min) % self._tick).isoformat(),
                )
            case "b":
                return BOOLEAN, "TRUE" if raw_value == "1" else "FALSE"
            case _:
                return EMPTY, None

    def _date(self, serial: float) -> Cell:
        # Excel's 1900 date system wrongly treats 1900 as a leap year: serial 60 is the nonexistent 29 February.
        epoch = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return (
                DATE,
                (epoch + round(serial * self._ticks_per_day) * self._tick).isoformat(),
            )
        except OverflowError:
            return EMPTY, None

    def _shared_strings(self, part: str | None) -> Callable[[int], str]:
        """Return a function that looks up shared strings by index. The strings are stored in a single byte buffer."""
        encoded, offsets = bytearray(), array("q", [0])
        for item in self._children(part, "*") if part in self._zip.namelist() else ():
            encoded += self._text(item).encode()
            offsets.append(len(encoded))
        return lru_cache(_STRING_CACHE_SIZE)(
            lambda index: encoded[offsets[index] : offsets[index + 1]].decode()
        )

    def _text(self, item: ElementTree.Element) -> str:
        """Return a string item's plain text, concatenating any rich text runs."""
        runs = [item, *item.findall(self._tags["r"])]
        return "".join([run.findtext(self._tags["t"], "") for run in runs])

    def _links(self, part: str) -> dict[str, str]:
        """Return the target paths of a part's relationships, keyed by both relationship id and type."""
        directory, name = posixpath.split(part)
        paths = {}
        for rel in self._xml(posixpath.join(directory, "_rels", f"{name}.rels")):
            path = posixpath.normpath(
                posixpath.join(directory, rel.get("Target"))
            ).lstrip("/")
            paths[rel.get("Id")] = paths[posixpath.basename(rel.get("Type"))] = path
        return paths if part else {"officeDocument": "xl/workbook.xml", **paths}

    def _xml(self, part: str | None) -> ElementTree.Element:
        """Return a part's root element, or an empty element if the part is missing."""
        return ElementTree.fromstring(
            self._zip.read(part) if part in self._zip.namelist() else "<absent/>"
        )


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that have a date or time format."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        code = re.sub(_FORMAT_LITERAL_PATTERN, "", custom_format.get("formatCode"))
        is_date_format[int(custom_format.get("numFmtId"))] = bool(
            re.search("[dmyhs]", code, re.IGNORECASE)
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


class _ColumnNumberCache(dict):
    """Memoized mapping from column letters to column numbers, e.g. ``AB`` to 28."""

    def __missing__(self, letters: str) -> int:
        self[letters] = (
            self[letters[:-1]] * 26 + ord(letters[-1]) - ord("A") + 1 if letters else 0
        )
        return self[letters]


class _Sheet:
    """A sheet validated by a first pass over its rows.

    That pass records the ``header`` row, ``last_row``, ``last_column`` and the ``mixed`` columns: those whose data
    rows contain values other than dates and missing-value markers.
    """

    def __init__(self, workbook: _Workbook, missing_markers: Collection[str]):
        is_small = workbook.sheet_bytes <= _SMALL_SHEET_BYTES
        self._pass = partial(iter, list(workbook.rows())) if is_small else workbook.rows
        self.header = {}
        self.last_row = 1
        self.last_column = 0
        self.mixed = set()
        self._is_sorted, prev_row_number = True, 0
        for row_number, cells in self._pass():
            self._is_sorted = self._is_sorted and row_number > prev_row_number
            prev_row_number = row_number
            self.last_row, self.last_column = max(self.last_row, row_number), max(
                self.last_column, *cells
            )
            if row_number == 1:
                self.header = cells
                continue
            for column in cells.keys() - self.mixed:
                cell_type, text = cells[column]
                if cell_type not in (DATE, EMPTY) and text not in missing_markers:
                    self.mixed.add(column)

    def rows(self) -> Iterator[tuple[int, Row]]:
        """Yield the data rows in order up to ``last_row``, including blank rows."""
        next_row_number = 2
        for row_number, cells in (
            self._pass() if self._is_sorted else self._sorted_rows()
        ):
            if row_number > 1:
                yield from (
                    (blank_row_number, {})
                    for blank_row_number in range(next_row_number, row_number)
                )
                yield row_number, cells
                next_row_number = row_number + 1

    def _sorted_rows(self) -> Iterator[tuple[int, Row]]:
        for chunk_index in range(self.last_row // _SORTED_ROWS + 1):
            rows = {
                row_number: cells
                for row_number, cells in self._pass()
                if row_number // _SORTED_ROWS == chunk_index
            }
            yield from sorted(rows.items())


def _read_sheet(
    data: bytes | None, missing_markers: Collection[str] = (), ticks_per_second: int = 1
) -> _Sheet | None:
    """Return the first sheet, or None if the file is corrupt. Out-of-memory errors are not corruption and propagate."""
    try:
        return _Sheet(_Workbook(data, ticks_per_second), missing_markers)
    except Exception as error:
        # A corrupt file can raise almost any zip, inflate or XML error, and must not fail the whole scan.
        if isinstance(error, MemoryError) or str(error).startswith(
            xml_errors.XML_ERROR_NO_MEMORY
        ):
            raise
        return None


def _extract_cells(
    row: Mapping[int, Cell], columns: Sequence[int | None]
) -> tuple[str, list[str | None]]:
    cells = [row.get(column, (EMPTY, None)) for column in columns]
    return "".join([cell_type for cell_type, _ in cells]), [text for _, text in cells]


def known_columns(
    data: bytes | None,
    headers: Sequence[str],
    required: Collection[str],
    wanted: Collection[str],
    missing_markers: Collection[str],
) -> Iterator[tuple]:
    """Yield the row number, last row number, column types, cell types and cell values for each sheet row.

    Columns are ordered by ``headers``, and data rows are populated only for the ``wanted`` ones. A column's type is
    DATE if it contains only dates. Row 1 is always yielded: it has no cells if the file is unreadable, and it is the
    only row if a required header is missing or ``wanted`` is empty.
    """
    if (sheet := _read_sheet(data, missing_markers)) is None:
        yield 1, None, None, None, None
        return
    column_by_header = {
        text: column for column, (_, text) in sorted(sheet.header.items(), reverse=True)
    }
    yield 1, sheet.last_row, None, *_extract_cells(
        sheet.header, [column_by_header.get(header) for header in headers]
    )
    if not wanted or any(header not in column_by_header for header in required):
        return

    columns = [
        column_by_header.get(header) if header in wanted else None for header in headers
    ]
    column_types = "".join(
        [TEXT if column in sheet.mixed else DATE for column in columns]
    )
    for row_number, row in sheet.rows():
        yield row_number, sheet.last_row, column_types, *_extract_cells(row, columns)


def all_columns(data: bytes | None) -> Iterator[tuple]:
    """Yield the row number, unique column names, cell types and cell values for each sheet row.

    Dates have millisecond precision. An unreadable file yields only row 1, with no column names.
    """
    if (sheet := _read_sheet(data, ticks_per_second=1000)) is None:
        yield 1, None, None, None
        return
    columns = range(1, sheet.last_column + 1)
    cell_types, headers = _extract_cells(sheet.header, columns)
    yield 1, (names := _unique_column_names(headers)), cell_types, headers
    for row_number, row in sheet.rows():
        yield row_number, names, *_extract_cells(row, columns)


def _unique_column_names(headers: Sequence[str | None]) -> list[str]:
    """Name empty headers by their index and deduplicate repeated names with the lowest unused numeric suffix."""
    names = [header or f"Unnamed: {index}" for index, header in enumerate(headers)]
    used_names, seen = set(names), set()
    for index in sorted(range(len(names)), key=lambda index: not headers[index]):
        if (name := names[index]) in seen:
            names[index] = next(
                f"{name}.{suffix}"
                for suffix in count(1)
                if f"{name}.{suffix}" not in used_names
            )
            used_names.add(names[index])
        seen.add(name)
    return names


def decode_batches(
    batches: Iterator[pa.RecordBatch],
    decode: Callable[[bytes | None], Iterator[tuple]],
    fields: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Replace each download's ``file_bytes`` with the rows produced by ``decode``, whose schema is ``fields``."""
    for batch in batches:
        downloads = batch.drop_columns("file_bytes")
        rows = (
            (index, *row)
            for index, data in enumerate(batch["file_bytes"])
            for row in decode(data.as_py())
        )
        while chunk := list(_next_batch(rows)):
            indices, *columns = zip(*chunk)
            decoded = downloads.take(pa.array(indices))
            for field, values in zip(fields, columns):
                decoded = decoded.append_column(field, pa.array(values, field.type))
            yield decoded


def _next_batch(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield rows until the estimated size of their cells (each row's last item) reaches ``_BATCH_SIZE``.

    Wide rows or long values therefore produce batches with fewer rows.
    """
    size = 0
    while size < _BATCH_SIZE and (row := next(rows, None)):
        cells = row[-1] or [None]
        size += 16 * len(cells) + sum(map(len, filter(None, cells)))
        yield row
