"""Generate a deliberately corrupted copy of a data directory. All malformed values are synthetic test data."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import RAW_TABLES

# Columns guaranteed to be non-null in every delivery; some are also guaranteed unique.
_KEY_COLUMNS = {
    "students": {"student_id"},
    "encounters": {"encounter_id"},
    "store_xref": {
        "store_id",
        "retail_store_no",
        "cafe_location",
        "auto_shop_code",
        "gl_entity",
    },
    "retail_pos_lines": {"txn_id"},
    "auto_work_order_lines": {"wo_number"},
    "products": {"sku"},
    "lookups": {"list_name", "code"},
}
_MASTER_TABLES = ("students", "store_xref", "products", "lookups")

_EDGE_CASE_VALUES = (
    *(
        "",
        " ",
        "0",
        "-3",
        "+7",
        "1.",
        ".5",
        "1e3",
        "0.005",
        "-12.345",
        "2147483648",
        "99999999999.00",
        "١٢",
    ),
    *(
        "2026-02-30",
        "2026-1-5",
        "0000-01-01",
        "2025-12-29",
        "20251229",
        "12/29/2025",
        "13/1/2026",
        "2026",
    ),
    *(
        "2025-12-29T24:00:00",
        "2025-12-29T00:00:00",
        "2025-12-29 08:00:00",
        "12/29/2025 12:05 AM",
    ),
    *("1/2/2026 0:30 PM", "T", "é", 'a "quoted", \\ value\r\non two lines'),
)


def _corrupt_value(value: object, rng: random.Random, rate: float) -> object:
    if isinstance(value, dict):
        return {
            field: _corrupt_value(entry, rng, rate) for field, entry in value.items()
        }
    if isinstance(value, list):
        entries = [_corrupt_value(entry, rng, rate) for entry in value]
        return (
            rng.choice([None, [], entries * 2, [None, *entries]])
            if rng.random() < rate
            else entries
        )
    if rng.random() >= rate:
        return value
    if not isinstance(value, str):
        return None
    mutations = [
        None,
        f" {value}  ",
        value.swapcase(),
        f"{value}\n",
        f"\t{value}",
        value[:-1],
        value[1:],
    ]
    return rng.choice(mutations if rng.random() < 0.6 else _EDGE_CASE_VALUES)


def _make_conflicting_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Return master rows whose normalized key collides with an existing row, with attributes from another row."""
    if table_name == "store_xref":
        first, last = rows[0], rows[-1]
        return [
            {
                **first,
                "store_id": "ST00001",
                "retail_store_no": "1",
                "auto_shop_code": "A",
                "card_merchant_id": None,
            },
            {
                **last,
                "store_id": "ST00002",
                "retail_store_no": "2",
                "cafe_location": "b",
                "gl_entity": "2",
            }
            | {
                "sales_tax_rate": "7%",
                "card_merchant_id": "",
                "cafe_merchant_id": None,
                "city": ' Two,\n"Towns" ',
            },
            {**last, "store_id": "ST99999", "city": ""},
        ]
    if table_name == "products":
        conflicts_by_sku = {
            f" {row['sku'].lstrip('0')}": rng.choice(rows)
            for row in rng.sample(rows, 200)
        }
        return [{**row, "sku": sku} for sku, row in conflicts_by_sku.items()]
    if table_name == "lookups":
        lookups = [
            [row for row in rows if row["list_name"] == name]
            for name in ("school", "calendar", "facility")
        ]
        return [
            {**rng.choice(lookup), "code": f"  {row['code']}"}
            for lookup in lookups
            for row in rng.sample(lookup, 12)
        ]
    return []


def write_dirty_tables(
    source: Path, target: Path, seed: int = 1, rate: float = 0.03
) -> None:
    """Copy the raw tables with corrupted values, duplicate rows, conflicting master keys and shuffled row order."""
    rng = random.Random(seed)
    for table_name in RAW_TABLES:
        table = pq.read_table(source / f"{table_name}.parquet")
        rows = table.to_pylist()
        if table_name not in _MASTER_TABLES:
            rows += rng.choices(rows, k=len(rows) // 30) + [rng.choice(rows)] * 40
        keys = _KEY_COLUMNS.get(table_name, set())
        rows = [
            {
                column: value if column in keys else _corrupt_value(value, rng, rate)
                for column, value in row.items()
            }
            for row in rows
        ]
        rows += _make_conflicting_rows(table_name, rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{table_name}.parquet"
        )
