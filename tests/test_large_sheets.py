"""Sheets are streamed in two passes, so task memory usage does not depend on sheet size."""

import io
import re
import sys
from itertools import islice
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterlens.schema import SHEET_HEADERS
from rosterlens.sources import xlsx
from rosterlens.sources.workbooks import MISSING_MARKERS
from tests.support.tables import at
from tests.support.workbook_files import build_workbook

SHEET_PATH = "xl/worksheets/sheet2.xml"
HEADERS = list(SHEET_HEADERS.values())


def patch_sheet_xml(data: bytes, transform) -> bytes:
    """Return a copy of the workbook with `transform` applied to the first sheet's XML."""
    buffer = io.BytesIO()
    with ZipFile(io.BytesIO(data)) as src, ZipFile(buffer, "w", ZIP_DEFLATED) as dst:
        for name in src.namelist():
            dst.writestr(
                name,
                transform(src.read(name)) if name == SHEET_PATH else src.read(name),
            )
    return buffer.getvalue()


def build_date_column_workbook(n_rows: int, last_row: bytes = b"") -> bytes:
    rows = b'<row><c s="1"><v>45839</v></c></row>' * n_rows + last_row
    return patch_sheet_xml(
        build_workbook([["Start"]]),
        lambda xml: xml.replace(b"</sheetData>", rows + b"</sheetData>"),
    )


def decode(data: bytes, headers=("Start",)):
    return xlsx.known_columns(data, headers, (), headers, MISSING_MARKERS)


def test_decodes_million_rows_with_bounded_memory():
    data = build_date_column_workbook(999_999, b'<row><c t="str"><v>TBD</v></c></row>')
    baseline_blocks = sys.getallocatedblocks()
    peak_extra_blocks = 0
    for n_rows, row in enumerate(decode(data)):
        if n_rows % 100_000 == 1:
            # The column type accounts for the text in the last row from the first row onward.
            assert row == (
                n_rows + 1,
                1_000_001,
                xlsx.TEXT,
                xlsx.DATE,
                ["2025-07-01T00:00:00"],
            )
            peak_extra_blocks = max(
                peak_extra_blocks, sys.getallocatedblocks() - baseline_blocks
            )
    assert n_rows == 1_000_000 and peak_extra_blocks < 50_000


# Deliberately corrupt the last row of a large sheet while keeping the ZIP archive valid.
@pytest.mark.parametrize(
    "last_row",
    [b"<row><c>", b'<row><c t="s"><v>99</v></c></row>', b'<row r="2000000"/>'],
)
def test_large_sheet_with_corrupt_last_row_yields_no_data_rows(last_row):
    data = build_date_column_workbook(80_000, last_row)
    assert list(decode(data)) == [(1, None, None, None, None)]
    assert list(xlsx.all_columns(data)) == [(1, None, None, None)]


def test_two_pass_decoding_matches_single_pass(sample_dir, monkeypatch):
    def decode_all():
        return [[*decode(data, HEADERS), *xlsx.all_columns(data)] for data in files]

    files = pq.read_table(f"{sample_dir}/workbooks.parquet")["file_bytes"].to_pylist()
    single_pass_result = decode_all()
    monkeypatch.setattr(xlsx, "_SMALL_SHEET_BYTES", 0)
    assert decode_all() == single_pass_result


def test_sorts_out_of_order_rows(monkeypatch):
    def reverse_rows(xml: bytes) -> bytes:
        rows = re.findall(rb"<row .*?</row>", xml)
        return xml.replace(b"".join(rows), b"".join(reversed(rows)))

    data = build_workbook(
        [["Start"], ["a"], [], [at("2025-07-01")], [], [], [], ["b"], [3]]
    )
    monkeypatch.setattr(xlsx, "_SMALL_SHEET_BYTES", 0)
    monkeypatch.setattr(xlsx, "_SORTED_ROWS", 3)
    assert list(decode(patch_sheet_xml(data, reverse_rows))) == list(decode(data))
    assert [row[0] for row in decode(data)] == list(range(1, 10))


def test_large_cells_reduce_rows_per_batch():
    downloads = pa.record_batch(
        {
            "workbook_id": [1],
            "file_bytes": [build_workbook([["x" * 30_000] * 5] * 1000)],
        }
    )
    string_list = pa.list_(pa.string())
    schema = pa.schema(
        {
            "sheet_row": pa.int64(),
            "names": string_list,
            "kinds": pa.string(),
            "cells": string_list,
        }
    )
    batch_sizes = [
        len(batch)
        for batch in xlsx.decode_batches([downloads], xlsx.all_columns, schema)
    ]
    assert sum(batch_sizes) == 1000 and max(batch_sizes) < 20


def test_shared_strings_and_hyperlinks_are_not_retained_as_python_objects():
    links = (
        b"</sheetData><hyperlinks>"
        + b'<hyperlink ref="A1"/>' * 60_000
        + b"</hyperlinks>"
    )
    data = build_workbook([["Start"], *([f"text {i}"] for i in range(60_000))])
    data = patch_sheet_xml(data, lambda xml: xml.replace(b"</sheetData>", links))
    baseline_blocks = sys.getallocatedblocks()
    rows = decode(data)
    assert next(islice(rows, 60_000, None))[-1] == ["text 59999"]
    assert sys.getallocatedblocks() - baseline_blocks < 60_000
