"""Generate a synthetic test snapshot in which nearly every value is an edge case.

Values are sampled from small pools, so duplicate keys, version ties and orphaned foreign keys are
common.
"""

from __future__ import annotations

import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from assayer.standards.catalog import STANDARD_FIELDS
from assayer.standards.deliveries import LAYOUTS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}

_BLANKS = [None, "", "  ", "\t"]
_TEXTS = [
    *_BLANKS,
    "\xa0",
    "a",
    " a ",
    "A",
    "é",
    "～",
    "\U0001f600",
    'x, "y"\nz',
    "o'k\\",
]
_IDS = [None, -1, 0, *range(2**40, 2**40 + 40)]
_AMOUNTS = [
    None,
    nan,
    inf,
    -inf,
    0.0,
    -0.0,
    -1.5,
    0.005,
    1.005,
    1.005,
    2.01,
    2.01,
    19.9,
    19.9,
]
_DATES = [
    *_BLANKS,
    *(
        "2024",
        "2024-3",
        "2024-3-1",
        "2024-03-01",
        " 2024-03-01 23:59",
        "\t2024-03-01T01",
    ),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-03-01x",
        "2024-03 1",
        "01/03/2024",
        "tbd",
        "0000-00-00",
    ),
    *("2025-01-01", "2025-01-02", "0001-01-01", "1582-10-10"),
]
_ARRIVAL_TIMES = [
    datetime(1969, 12, 31, 12),
    datetime(2023, 12, 2),
    datetime(2023, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 2),
    datetime(2024, 1, 7),
    datetime(2024, 2, 9, 2, 30),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 7, 1),
    datetime(2024, 12, 1),
]
_EMAILS = ["a@b", "a b@c.d", "a@b.c\n", " A@B.c", "a@b.c", "s@s.s", "a\v@b.c", "é@b.c"]
_COLUMN_NAMES = [
    "Email",
    " phone_or_email",
    "SSN",
    "classname",
    "account_id",
    "valid_from",
    "x",
]
_TABLE_NAMES = ["customer_payments", "ORDER_PAYMENTS ", "recorders", "logs", "Logs"]
_PATHS = [f"db.s.{t.strip()}.{c.strip()} " for t in _TABLE_NAMES for c in _COLUMN_NAMES]

_VALUE_POOLS = {
    "received_at": _ARRIVAL_TIMES,
    "email": [*_BLANKS, *_EMAILS],
    "phone": [
        *_BLANKS,
        *(f"+1 (555) 000-{n}" for n in range(30)),
        "15550001",
        "123456",
        "١٢٣٤٥٦٧",
    ],
    "status": [
        *_BLANKS,
        "active",
        " ACTIVE",
        "Closed",
        "inactive",
        "suspended",
        "actíve",
    ],
    "order_status": [
        None,
        "",
        "pending",
        "Shipped ",
        "returned",
        "completed",
        "canceled",
    ],
    "payment_method": [
        None,
        "",
        "card",
        "Bank Transfer",
        " cash",
        "credit card",
        "CREDIT CARD",
    ],
    "payment_status": [
        None,
        "",
        "completed",
        " Successful",
        "completed",
        "failed",
        "done",
    ],
    "quantity": [None, 0, -1, 1, 1, 1, 2, 2, 2, 2**62],
    "stock_quantity": [None, 0, -1, 5, 7],
    "column_id": [None, *range(150)],
    "column_name": [*_BLANKS, *_COLUMN_NAMES],
    "table_id": [None, *range(-5, 12)],
    "table_name": [None, " ", *_TABLE_NAMES],
    "schema_id": [None, 1, 2],
    "database_id": [None, 1, 2],
    "system_id": [None, 1, 2, 3],
    "schema_name": ["s", "S ", "s", ""],
    "database_name": ["db", "DB", "db", None],
    "security_classification": [
        *_BLANKS,
        "Public",
        " PUBLIC",
        "internal",
        "Restricted",
        "secret",
    ],
    "critical_data_element_flag": [None, True, False],
    "pii_flag": [
        None,
        "",
        " TRUE ",
        "false",
        "False",
        "false",
        "false",
        "false",
        "Y",
        "1",
    ],
    "total_record_count": [None, 0, -1, 1000, 1000, 1000, 1000, 2**40],
    "invalid_record_count": [None, -1, 0, 10, 20, 99, 100, 500, 1500],
    "tag_name": [None, " ", "source_system", "source_column", "Source_Column "],
    "tag_value": [None, "nowhere", *_PATHS],
}

# Raw CSV field values for landing records, exactly as they appear between delimiters.
_RAW_FIELDS = [
    *("", '""', "NA", '"null"', " NA", "#N/A N/A"),
    *("1", "2", "3", " +7 ", '"8"', "-0", "007", "\t9"),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "1.5",
        ".5e1",
        "2.",
        "1d",
        "inf",
        '"19,90"',
    ),
    *(
        "TRUE",
        " false ",
        "yes",
        "2024-3-5",
        '"a ""b"", c"',
        '"line\r\nbreak\n"',
        "back\\",
        " é ",
    ),
]


def _get_value_pool(name: str, data_type: str) -> list:
    if name.endswith("_date"):
        return _DATES
    return (
        _VALUE_POOLS.get(name)
        or {"bigint": _IDS, "double": _AMOUNTS, "string": _TEXTS}[data_type]
    )


def _draw(rng: random.Random, column_types: dict[str, str], rows: int) -> list[dict]:
    records = [
        {n: rng.choice(_get_value_pool(n, t)) for n, t in column_types.items()}
        for _ in range(rows)
    ]
    return records + records[::9]


def _generate_landing_records(rng: random.Random, rows: int) -> list[dict]:
    records = []
    for source, column_types in {**LAYOUTS, "Orders": LAYOUTS["orders"]}.items():
        header = ",".join(column_types)
        for part, first_line in enumerate(
            [header, header.upper(), header + ",", ""] if rows else []
        ):
            field_counts = rng.choices(
                [len(column_types)] * 6 + [1, 2, len(column_types) + 1], k=rows // 16
            )
            texts = [
                ",".join(rng.choices(_RAW_FIELDS, k=field_count))
                for field_count in field_counts
            ]
            records += [
                {
                    "file_name": f"{source}_{part}.csv",
                    "record_no": record_no,
                    "source_name": source,
                    "record_text": text,
                }
                for record_no, text in enumerate(
                    [first_line, *texts, "", " ", header, texts[0]]
                )
            ]
    return records


def _write(
    snapshot_dir: Path, table: str, column_types: dict[str, str], rows: list[dict]
) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    (snapshot_dir / f"{table}.parquet").mkdir()
    for part in range(3 if rows else 1):
        part_table = pa.Table.from_pylist(rows[part::3], schema)
        pq.write_table(
            part_table, snapshot_dir / f"{table}.parquet" / f"part-{part}.parquet"
        )


def write_snapshot(snapshot_dir: Path, rows: int, seed: int = 0) -> str:
    """Write each snapshot table as Parquet part files, with roughly ``rows`` rows per table."""
    rng = random.Random(seed)
    for source, column_types in LAYOUTS.items():
        if source != "metadata":
            bronze_schema = {**column_types, "received_at": "timestamp"}
            _write(
                snapshot_dir,
                f"bronze_{source}",
                bronze_schema,
                _draw(rng, bronze_schema, rows // 2),
            )

    catalog_rows = _draw(rng, STANDARD_FIELDS, rows)
    modified_rows = [{**row, "term_name": "old"} for row in catalog_rows[::7]]
    prior_rows = (
        catalog_rows[rows // 8 :]
        + modified_rows
        + _draw(rng, STANDARD_FIELDS, rows // 8)
    )
    _write(snapshot_dir, "bronze_metadata", STANDARD_FIELDS, catalog_rows)
    _write(snapshot_dir, "prior_metadata", STANDARD_FIELDS, prior_rows)

    landing_schema = {
        "file_name": "string",
        "record_no": "bigint",
        "source_name": "string",
        "record_text": "string",
    }
    _write(
        snapshot_dir,
        "landing_records",
        landing_schema,
        _generate_landing_records(rng, rows),
    )
    return str(snapshot_dir)
