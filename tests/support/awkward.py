"""Generate a data directory of edge-case rows. All values are synthetic, including the malformed ones.

Values are sampled from small pools of boundary cases, so ties, nulls and near matches are common. The data
is also skewed: a single cohort in a single city accounts for about a third of the rows.
"""

from __future__ import annotations

import json
import math
from pathlib import Path
from random import Random

from rosterlens.schema import COORDINATES, DATE_COLUMNS, SHEET_HEADERS
from tests.support.tables import OFFICES, SCHEMAS, append_file, at
from tests.support.workbook_files import make_download_row, build_roster_workbook

_TIMESTAMPS = [
    None,
    *map(
        at,
        [
            "1970-01-01",
            "2020-06-30",
            "2020-07-01",
            "2023-02-28T12:00",
            "2024-02-29",
            "2024-07-01",
        ],
    ),
    *map(
        at,
        [
            "2025-01-01",
            "2025-04-01",
            "2025-06-30T23:59:59.999999",
            "2025-07-01",
            "2025-09-07T00:30",
        ],
    ),
    *map(
        at,
        [
            "2025-09-30T08:15:00.000700",
            "2025-12-31",
            "2025-12-31T18:00",
            "2026-01-01",
            "2099-12-31",
        ],
    ),
]
_COORDINATES = [
    (None, 10.0),
    (math.nan, 10.0),
    (10.0, math.nan),
    (0.0, -78.5),
    (39.75, -105.0),
    (39.750001, -105.0),
    (39.8125, -104.9375),
    (40.1, -105.2),
    (-105.0, 39.75),
    (39.75, 105.0),
    (-39.75, -105.0),
    (51.5, 0.00001),
    (51.5, -0.00025),
    (-16.8, 180.0),
    (-16.8, -180.0),
    (-16.7, -179.99),
    (85.0, 20.0),
    (89.9, 20.0),
    (90.0, -160.0),
    (12345678.5, 181.0),
]
_EDGE_CASE_OFFICES = ["", " ", "BTO ", "bto", "Total", "#1", "Éco", "E\u0301co", "a,b"]
_VALUE_POOLS = {
    "office": [None, "BTO", "BTO", "ITO", "ITO", "Joint", *_EDGE_CASE_OFFICES],
    "cohort_name": [
        None,
        "",
        "null",
        "Alpha",
        "alpha\xa0 ",
        "a|b",
        "a",
        'say "hi"',
        "two\r\nlines",
        "\\",
        "～",
        "😀",
    ],
    "coach": [None, "", "Ana", "Ana\t", "b|c", "c", "Bo"],
    "city": [
        None,
        "",
        "null",
        "Unknown City",
        "Salem",
        "Sallem",
        "Salem ",
        "salem",
        "Slaem",
        "Sal😀m",
        "S",
        "T",
    ],
    "state": [None, "", "Unknown State", "OR", "OR", "OR", " or"],
    "country": [None, "", "USA", "USA", "USA", "usa"],
    "implementation": [None, "", "Yes", "Yes", "Yes", "No", "Dropout", "yes", "Yes "],
    "participants": [None, math.nan, 0.0, -1.5, 0.5, 2.0, 3.0, 450.0],
    "completed": [None, "Yes", "Yes", "yes", "No"],
    "likelihood": [None, "", "Unknown", "High", "Low", "75", "Low, maybe"],
    "site_name": [None, "", "Mill", "Yard"],
    "notes": [None, None, None, "tab\tand\nbreak <&>", "long " * 400],
    **dict.fromkeys(DATE_COLUMNS, _TIMESTAMPS),
    "recognition_date": [None] * 20 + _TIMESTAMPS,
}
_HOT_KEYS = {
    "office": "ITO",
    "cohort_name": "Open",
    "coach": "Cy",
    "city": "Hub",
    "state": "OR",
    "country": "USA",
}

_DATE_STRINGS = [
    *[
        "7/1/2025",
        "07/01/2025",
        "6/30/2025",
        "9/7/2025",
        "12/31/2099",
        "2/29/2024",
        "1/1/0001",
    ]
    * 3,
    *[
        "2025-07-01",
        "2025-06-30T23:59:59.999999",
        "2025-09-07T00:30:00",
        "2025-08-01T10:00:00.5",
    ]
    * 4,
    *[
        None,
        "",
        " ",
        "Pending",
        "2025",
        "45296",
        "8/1/25",
        "2/30/2026",
        "25/1/2026",
        "1/5/0000",
        "8/1/2025 ",
    ],
    *[
        "8/1/2025\n",
        "٨/١/٢٠٢٥",
        "2025-8-1",
        "2025-08-01 10:00:00",
        "2025-08-01T24:00:00",
        "2025-08-01T10:00",
    ],
    *[
        "2025-08-01T10:00:00Z",
        "2025-08-01T10:00:60",
        "2025-08-01T10:00:00.1234567",
        "0000-01-01",
        "2026-02-29",
    ],
    "2025-08-01T10:00:00.000",
]
_NUMBER_STRINGS = [
    *["39.75", " 39.75 ", "3.975e1", "+.5", "5.", "0", "-105", "1E-5"] * 3,
    *[
        None,
        "",
        "TBD",
        "1,5",
        "1d",
        "1f",
        "NaN",
        "Infinity",
        "1e999",
        "0x10",
        "39.75°",
        "39.75\n",
        "\t1",
        ".",
        "1_0",
    ],
]
_DATE_ARGUMENTS = [
    *[
        None,
        "2025-07-01",
        "2025-7-1",
        "2025-09-07",
        "2025-09-08",
        "1969-12-31",
        "2099-12-31",
        "2100-01-01",
    ]
    * 3,
    *[
        "1970-01-02",
        "2060-05-05",
        "0001-01-01",
        "",
        "2025-02-30",
        "0000-01-01",
        "2025-07",
        "2025-07-01\n",
        "25-07-01",
    ],
]
_FILTER_SELECTIONS = [
    None,
    [],
    ["BTO"],
    ["ITO", "BTO", "ITO"],
    ["", None, "Nowhere"],
    ["Total", None],
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    """Write each table as three files, with the rows in random order."""
    rng = Random(seed)
    tables = {
        "sites": _generate_sites(rng, 900),
        "sites_raw": _generate_raw_sites(rng, 600),
        "site_records": _records(rng, 400),
        "workbooks": _generate_workbooks(rng),
        "snapshot_sites": _generate_snapshot_rows(rng),
        "snapshots": [
            {"snapshot_id": snapshot_id, "announced_at": at(f"2025-{month:02}-01")}
            for month, snapshot_id in enumerate([1, 2, 2, 4, 5, 8, 7, 8], start=2)
        ],
        "report_requests": _generate_requests(rng, 150),
        "offices": list(OFFICES),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            append_file(data_dir, name, rows[part::3])


def write_empty_tables(data_dir: Path) -> None:
    """Write each table with its schema and no rows."""
    for name in SCHEMAS:
        append_file(data_dir, name, [])


def _generate_sites(rng: Random, count: int) -> list[dict]:
    sites = []
    for i in range(count):
        row = {name: rng.choice(pool) for name, pool in _VALUE_POOLS.items()}
        row |= dict(zip(COORDINATES, rng.choice(_COORDINATES)))
        if rng.random() < 0.33:
            row |= _HOT_KEYS
        elif row["office"] in ("#1", " "):
            row["implementation"] = "No" if row["office"] == "#1" else "Maybe"
        is_duplicate = sites and rng.random() < 0.1
        sites.append(
            {**(rng.choice(sites) if is_duplicate else row), "row_id": 3 * i - 10}
        )
    return sites


def _generate_raw_sites(rng: Random, count: int) -> list[dict]:
    pools = {
        **dict.fromkeys(DATE_COLUMNS, _DATE_STRINGS),
        **dict.fromkeys(COORDINATES, _NUMBER_STRINGS),
    }
    return [
        site | {name: rng.choice(pool) for name, pool in pools.items()}
        for site in _generate_sites(rng, count)
    ]


def _records(rng: Random, count: int) -> list[dict]:
    records = []
    for site in _generate_raw_sites(rng, count):
        site["participants"] = rng.choice([None, 2, 2.5, "3", "many", True])
        site["likelihood"] = rng.choice([site["likelihood"], 75, False, [1, "x"]])
        site["latitude"] = rng.choice([site["latitude"], 39.75])
        fields = {
            header: site[name]
            for name, header in SHEET_HEADERS.items()
            if rng.random() < 0.97
        }
        payload = json.dumps(
            {**fields, "office": "ignored", "Extra": {"Office": 1}},
            ensure_ascii=rng.random() < 0.5,
        )
        split_index = rng.randrange(1, len(payload))
        malformed = [
            None,
            "",
            "null",
            "[]",
            "{}",
            "7",
            f"[{payload}]",
            f"{payload} x",
            f"{payload},{payload}",
        ]
        malformed += [payload[:split_index], payload[split_index:]]
        records.append(
            {
                "row_id": site["row_id"],
                "record_json": rng.choice([payload] * 30 + malformed),
            }
        )
    return records


def _generate_workbooks(rng: Random) -> list[dict]:
    files = [
        build_roster_workbook(
            [site | {"participants": 2.5} for site in _generate_raw_sites(rng, 40)]
        )
        for _ in range(8)
    ]
    files += [
        build_roster_workbook([]),
        build_roster_workbook([], ["office"]),
        files[0][:300],
        b"",
        None,
    ]
    return [
        make_download_row(
            workbook_id,
            data,
            rng.choice(["a.xlsx", "A.xlsx", "b.xlsx"]),
            day=rng.randint(1, 3),
        )
        for workbook_id, data in enumerate(files, start=1)
    ]


def _generate_snapshot_rows(rng: Random) -> list[dict]:
    """Generate snapshot rows. Snapshots 3 and 9 are never announced, 4 is announced but empty, and 6 does not exist."""
    sites, rows = _generate_sites(rng, 150), []
    for snapshot_id in (1, 2, 3, 5, 7, 8, 9):
        rows += [
            site | {"snapshot_id": snapshot_id, "row_id": row_id}
            for row_id, site in enumerate(sites)
        ]
        sites = [dict(site) for site in sites if rng.random() < 0.9] + _generate_sites(
            rng, 20
        )
        for site in rng.sample(sites, 30):
            column = rng.choice(
                [
                    "planned_end",
                    "implementation",
                    "recognition_date",
                    "participants",
                    "coach",
                ]
            )
            site[column] = rng.choice(_VALUE_POOLS[column])
    return rows


def _generate_requests(rng: Random, count: int) -> list[dict]:
    requests = [
        {
            "request_id": request_id,
            "requested_at": at(
                f"2025-{rng.randint(1, 12):02}-{rng.choice(['01', '28T23:59:59'])}"
            ),
            "start_arg": rng.choice(_DATE_ARGUMENTS),
            "end_arg": rng.choice([None] * 40 + _DATE_ARGUMENTS),
            "site_type": rng.choice([None, "all", "yes", "no", "Yes", ""]),
            "chosen_offices": rng.choice(_FILTER_SELECTIONS),
        }
        for request_id in range(count)
    ]
    return requests + rng.sample(requests, 20)
