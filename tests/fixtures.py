"""Small invented tables for edge cases (all rows are made up for the tests)."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from marketlens.sources.schemas import TABLES

_ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def write_tables(folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write each table's rows (in declared column order) as ``folder/<table>.parquet``."""
    os.makedirs(folder, exist_ok=True)
    for name, spec in TABLES.items():
        fields = [pa.field(f.name, _ARROW[f.dataType.simpleString()]) for f in spec.schema.fields]
        data = rows.get(name, [])
        cols = list(zip(*data)) if data else [[] for _ in fields]
        arrays = [pa.array(list(c), type=f.type) for c, f in zip(cols, fields)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)), f"{folder}/{name}.parquet")
    return folder


def d(s: str) -> date:
    return date.fromisoformat(s)


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def m(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


# Invented store: namesakes, a NULL surname, a seller that never sold, a
# product without category, stock rows at and under 20, and five sale
# requests exercising every outcome.
EDGE = {
    "product_categories": [(1, "tools"), (2, "toys"), (3, "unused")],
    "customers": [
        (1, "Ann", "Lee", "North", "xxxx"),
        (2, "Ann", "Lee", "North", "xxxx"),
        (3, "Bo", None, "South", "xxxx"),
        (4, "Cy", "Orr", "South", None),
    ],
    "sellers": [(1, "Active", "Peru"), (2, "Lapsed", "Portugal"), (3, "Never", "Chad")],
    "products": [
        (1, "hammer", m(10), m(6), 1),
        (2, "hammer", m(20), m(5), 1),
        (3, "kite", m(5), m(4), 2),
        (4, "loose", m(8), m(4), None),
    ],
    "order_headers": [
        (1, d("2022-03-01"), 1, 2, "Completed"),
        (2, d("2023-03-01"), 2, 2, "returned"),
        (3, d("2024-01-15"), 3, 1, "Inprogress"),
        (4, d("2024-03-15"), 3, 1, "Returned"),
        (5, d("2024-04-01"), 1, 1, None),
    ],
    "order_items": [
        (1, 1, 1, 10, m(10)),
        (2, 1, 2, 5, m(20)),
        (3, 2, 1, 9, m(10)),
        (4, 2, 2, 1, m(20)),
        (5, 3, 3, 4, m(5)),
        (6, 4, 4, 5, m(8)),
        (7, 3, 1, 3, m(10)),
    ],
    "payments": [
        (1, 1, d("2022-03-01"), "Succeeded"),
        (2, 2, d("2023-03-01"), "Refunded"),
        (3, 3, d("2024-01-15"), "Succeeded"),
        (4, None, d("2024-02-01"), "Failed"),
    ],
    "shipments": [
        (1, 1, d("2022-03-06"), None, "a", "Delivered"),
        (2, 2, d("2023-03-07"), d("2023-03-17"), "b", "Returned"),
        (3, 4, d("2024-03-16"), d("2024-03-20"), "b", "Returned"),
    ],
    "inventory": [
        (1, 1, 46, 1, "01/01/24"),
        (2, 1, 5, 2, "01/01/24"),
        (3, 2, 20, 1, "01/01/24"),
        (4, 3, 19, 1, "31/02/24"),
    ],
    "sale_requests": [
        (1, ts("2024-06-30 10:00:00"), ts("2024-06-30 10:00:01"), 101, 1, 1, 101, 1, 40),
        (2, ts("2024-06-30 10:01:00"), ts("2024-06-30 10:01:01"), 102, 1, 1, 102, 1, 10),
        (3, ts("2024-06-30 10:02:00"), ts("2024-06-30 10:02:01"), 103, 1, 1, 103, 1, 6),
        (4, ts("2024-06-30 10:03:00"), ts("2024-06-30 10:03:01"), 104, 1, 1, 104, 99, 1),
        (5, ts("2024-06-30 10:04:00"), ts("2024-06-30 10:04:01"), 1, 1, 1, 105, 2, 1),
    ],
}
