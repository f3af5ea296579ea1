"""Synthetic source tables for the tests. All names, URLs and malformed values are fictional."""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from giftloom.schemas import (
    DONATION_HEADER,
    FUNDRAISER_HEADER,
    INDEX,
    RAW_DONATION_COLUMNS,
    RAW_FUNDRAISER_COLUMNS,
)

BOM = "\N{BYTE ORDER MARK}"
NBSP = "\N{NO-BREAK SPACE}"
BASE_TIMESTAMP = datetime(2022, 1, 14, 9, 20, 3, tzinfo=timezone.utc)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_EXPORT_SCHEMA = pa.schema(
    {"file_name": pa.string(), "modified_time": _TIMESTAMP_TYPE, "content": pa.string()}
)
TABLE_SCHEMAS = {
    "raw_donations": pa.schema(dict.fromkeys(RAW_DONATION_COLUMNS, pa.string())),
    "raw_fundraisers": pa.schema(dict.fromkeys(RAW_FUNDRAISER_COLUMNS, pa.string())),
    "donation_exports": _EXPORT_SCHEMA,
    "fundraiser_exports": _EXPORT_SCHEMA,
    "event_list_lines": pa.schema(
        {"source_file": pa.string(), "line_no": pa.int64(), "line": pa.string()}
    ),
    "event_list_files": pa.schema(
        {
            "path": pa.string(),
            "delivery_id": pa.int64(),
            "modified_time": _TIMESTAMP_TYPE,
            "content": pa.binary(),
        }
    ),
    "erasure_requests": pa.schema(
        {"request_id": pa.int64(), "profile_url": pa.string()}
    ),
}

HOT_FUND = "7"

_DIRTY_NUMBERS = [
    "$5.0",
    "5,00",
    " 12.5\t",
    "1e3",
    ".5",
    "5.",
    "inf",
    "-Infinity",
    "0",
    "-0.0",
    "1d",
]
_DIRTY_INTEGERS = [
    "12.0",
    "12.5",
    "-2.5",
    "x",
    "1.2K",
    "1e2",
    " 3 ",
    "9223372036854775808",
]
_DIRTY_VALUES = {
    INDEX: [*_DIRTY_INTEGERS, "9223372036854775807", "70000", "5000000000"],
    "donation_id": ["12", "12.0", " "],
    "fund_id": ["7.0", "007", "7.5", "-7", " 7", "7\n", "1e3", "٧", "1" * 25],
    "amount": [*_DIRTY_NUMBERS, "-40", "-900", "1e7"],
    "progress": _DIRTY_NUMBERS,
    "goal": [*_DIRTY_NUMBERS, "0.001", "1e9"],
    "n_donors": _DIRTY_INTEGERS,
    "length": _DIRTY_INTEGERS,
    "created_at": [
        "2019-11-03 01:30:00-0500",
        "2019-9-1T3:4:5+05",
        "2019-09-01T23:30:00Z",
        "2019-09-01",
        "2019-02-30T10:00:00-05:00",
        "2019-09-01T23:30:00.5-05:00",
        " 2019-09-05T10:00:00+18:00 ",
        "2019-09-05T10:00:00+18:01",
        "2019-08-01T00:00:00+00:00",
    ],
    "date_created": [
        "2019/09/01",
        "2019-9-4",
        "09/01/2019",
        "2019-09",
        "2019-02-30",
        "2019-9-1T23:",
    ],
    "is_offline": ["TRUE", "1", "yes", " true"],
    "is_anonymous": ["fAlSe", "0", "true "],
    "name": [
        'Doe, "Jo"',
        "Jo Doe\r\nand family",
        "Nan",
        "null",
        "Jo 💛",
        "back\\slash",
    ],
    "currencycode": ["usd", "EUR", "CAD"],
    "tag": ["medical", "Medical "],
    "state": ["N/A", "fl"],
    "description": [
        "FIRE! Ünïcödé café ΟΔΟΣ",
        "e\N{COMBINING ACUTE ACCENT} 火事 💛\r\n",
        "12 34",
    ],
}
_WORDS = (
    "the flood fire firefighter family's kids lost pray thank2you roof school surgery puppy team "
    "church uninsured storm-damage"
).split()
_DIRTY_LINES = [
    "",
    " , ",
    "0",
    "fund_id",
    "0.0",
    "4,11,,",
    "12,x",
    '1,"2,2"',
    '3,"13"',
    '"14',
    '"1"5',
    '"",16,""',
    f"{NBSP}17{NBSP}",
    "\t18.00 ",
    f"{BOM}19",
    "١٢",
    "0020",
    "21.5",
    'a"b,22',
    '"a,""b",23',
    "-3",
]
_LIST_NAMES = [
    "all_River_Flood_fund_ids.csv",
    "all_River_Flood_fund_ids",
    "all_Storm_fund_ids",
    "all_Río +100%,_fund_ids.csv",
    "all_fund_ids.csv",
    "all_all_X_fund_ids",
    "all_Xfund_ids",
    "all_A;B_fund_ids",
    "all__fund_ids",
    "all_Old_fund_ids.txt",
    "all_Y_fund_ids.CSV",
    "notes.txt",
    "All_Z_fund_ids",
    "all_Z_fund_ids ",
]


def write_tables(folder: Path, **rows: Sequence[dict]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(list(rows.get(table_name, ())), schema)
        pq.write_table(table, folder / f"{table_name}.parquet")
    return str(folder)


def csv_text(header: Sequence[str], rows: Sequence[dict], **dialect) -> str:
    """Serialize rows as a CSV export, leaving the index column's header blank."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(["" if name == INDEX else name for name in header])
    writer.writerows([row.get(name.lower()) for name in header] for row in rows)
    return buffer.getvalue()


def export_files(*contents: str) -> list[dict]:
    return [
        {
            "file_name": f"part {index}.csv",
            "modified_time": BASE_TIMESTAMP + timedelta(microseconds=283_900 * index),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def list_file(path: str, delivery_id: int, content: bytes) -> dict:
    return {
        "path": path,
        "delivery_id": delivery_id,
        "modified_time": BASE_TIMESTAMP,
        "content": content,
    }


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables with dirty values and duplicates, about a third skewed to one fund."""
    rng = Random(seed)
    donations = _with_duplicates(rng, [_random_donation(rng) for _ in range(1200)])
    fundraisers = _with_duplicates(rng, [_random_fundraiser(rng) for _ in range(160)])
    new_donations = donations[:80] + [
        _random_donation(rng, ids=2000) for _ in range(240)
    ]
    new_fundraisers = fundraisers[:40] + [
        _random_fundraiser(rng, funds=110) for _ in range(60)
    ]
    lines = [
        {"source_file": name, "line_no": line_no, "line": line}
        for name in _LIST_NAMES
        for line_no, line in enumerate(_random_list_lines(rng), start=1)
    ]
    rng.shuffle(lines)
    list_files = [
        list_file(name, delivery_id, _random_list_bytes(rng))
        for name in [
            *_LIST_NAMES[1:],
            "all_New_fund_ids",
            "all_old/Q_fund_ids",
            "._all_fund_ids",
        ]
        for delivery_id in rng.sample([1, 2, 3], rng.randint(1, 3))
    ]
    profiles = [f"https://example.org/u/{user_id}" for user_id in range(0, 720, 4)]
    erasure_urls = [
        *profiles,
        profiles[1],
        None,
        "",
        "NaN",
        f" {profiles[2]}1",
        profiles[3].upper(),
    ]
    return {
        "raw_donations": donations,
        "raw_fundraisers": fundraisers,
        "donation_exports": _make_dirty_export(DONATION_HEADER, new_donations),
        "fundraiser_exports": _make_dirty_export(FUNDRAISER_HEADER, new_fundraisers),
        "event_list_lines": lines,
        "event_list_files": [*list_files, list_file("all_Storm_fund_ids", 4, b"")],
        "erasure_requests": [
            {"request_id": index, "profile_url": url}
            for index, url in enumerate(erasure_urls)
        ],
    }


def _random_fund_id(rng: Random, funds: int = 80) -> str:
    return HOT_FUND if rng.random() < 1 / 3 else str(rng.randrange(funds))


def _inject_dirty_values(rng: Random, row: dict) -> dict:
    for column in row:
        draw = rng.random()
        if draw < 0.04:
            row[column] = rng.choice([None, "", "nan", "NaN"])
        elif draw < 0.16 and column in _DIRTY_VALUES:
            row[column] = rng.choice(_DIRTY_VALUES[column])
    return row


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    reindexed = [row | {INDEX: "3"} for row in rows[:10]]
    rows = [*rows, *rows[10:30], *reindexed, *[rows[0]] * (len(rows) // 5)]
    rng.shuffle(rows)
    return rows


def _random_donation(rng: Random, ids: int = 1100) -> dict:
    minutes = rng.choice([rng.randrange(0, 3000, 15), rng.randrange(0, 140_000, 10)])
    return _inject_dirty_values(
        rng,
        {
            INDEX: str(rng.randrange(1500)),
            "donation_id": str(rng.randrange(ids)),
            "amount": rng.choice(
                ["5", "10.10", "25.0", "100", f"{rng.uniform(1, 300):.2f}"]
            ),
            "is_offline": rng.choice(["True", "False"]),
            "is_anonymous": rng.choice(["True", "False", "False"]),
            "created_at": f"{(datetime(2019, 9, 1) + timedelta(minutes=minutes)).isoformat()}-05:00",
            "name": rng.choice(["Jo Doe", "Sam Roe", "Anonymous"]),
            "profile_url": rng.choice(
                [None, f"https://example.org/u/{rng.randrange(700)}"]
            ),
            "verified": "True",
            "currencycode": "USD",
            "fund_id": _random_fund_id(rng, 90),
            "checkout_id": str(rng.randrange(4000)),
            "date_created": f"2019-09-0{rng.randint(1, 3)}T22:00:00-05:00",
        },
    )


def _random_fundraiser(rng: Random, funds: int = 80) -> dict:
    description = " ".join(rng.choices(_WORDS, k=rng.randrange(1, 12)))
    return _inject_dirty_values(
        rng,
        {
            INDEX: str(rng.randrange(60)),
            "fund_id": _random_fund_id(rng, funds),
            "title": f"Help the {rng.choice(_WORDS)}",
            "tag": rng.choice(["Medical", "Emergency"]),
            "description": description,
            "date_created": f"2019-09-{rng.randint(1, 14):02d}T22:00:00-05:00",
            "organizer_name": f"Organizer {rng.randrange(8)}",
            "organizer_city": 'Town, "The Old"',
            "n_donors": str(rng.randint(7, 8)),
            "progress": rng.choice(["100", "100.0", "700"]),
            "goal": rng.choice(["150", "400"]),
            "url": f"https://example.org/f/{rng.randrange(150)}",
            "city": "Town",
            "state": rng.choice(["FL", "TX"]),
            "length": str(len(description)),
        },
    )


def _make_dirty_export(header: Sequence[str], rows: list[dict]) -> list[dict]:
    parts = [rows[start::10] for start in range(10)]
    reordered_header = [*header[:2], header[3], header[2].upper(), *header[4:]]
    return export_files(
        csv_text(header, parts[0]),
        csv_text(header, parts[1], lineterminator="\r\n") + "\r\n\n",
        BOM + csv_text(header, parts[2], quoting=csv.QUOTE_ALL),
        "\n" + csv_text(header, parts[3]).removesuffix("\n"),
        csv_text(reordered_header, parts[4]),
        csv_text([*header, "note", header[1]], parts[5]),
        csv_text(header[:-1], parts[6]),
        csv_text(header, parts[7]) + "1,short\n" + "," * 20,
        csv_text(header, parts[8]) + '9,"cut, ""off""\r\nhere\n',
        csv_text(header, parts[9]) + '5,6,bare"quote\\' + "," * (len(header) - 3),
        csv_text(header, []),
        ',id,"header cut short\n1,2,3\n',
        "",
        BOM,
    )


def _random_list_lines(rng: Random) -> list[str]:
    id_lines = [
        f"{index},{rng.randrange(100)}" for index in range(rng.choice([2, 3, 4, 45]))
    ]
    return [
        rng.choice([",0", "fund_id", "0", "", "5"]),
        *id_lines,
        *rng.sample(_DIRTY_LINES, 4),
    ]


def _random_list_bytes(rng: Random) -> bytes:
    text = rng.choice(["\n", "\r\n", "\r"]).join(_random_list_lines(rng))
    return text.encode() + b"\n3\xff1\n\xe2,32"
