"""Builders for small test inputs. All people, places and codes are synthetic."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallywright.sources.raw import RawTables
from tallywright.sources.schemas import SOURCES
from tests.comparing import RAW_TABLES


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_raw_df(spark: SparkSession, table_name: str, rows: Iterable) -> DataFrame:
    return make_df(spark, SOURCES[table_name].schema, rows)


def make_raw_tables(spark: SparkSession, **rows: Iterable) -> RawTables:
    """Build raw tables from the given rows. Omitted reference tables use defaults; other omitted tables are empty."""
    rows = {"lookups": LOOKUPS, "store_xref": STORES, "products": PRODUCTS, **rows}
    return RawTables(
        spark, RAW_TABLES, lambda name: make_raw_df(spark, name, rows.get(name, []))
    )


def write_parquet_tables(output_dir: Path, **rows: Iterable) -> str:
    """Write the same tables as :func:`make_raw_tables` to Parquet and return the directory path."""
    rows = {"lookups": LOOKUPS, "store_xref": STORES, "products": PRODUCTS, **rows}
    for name in RAW_TABLES:
        pq.write_table(
            make_arrow_table(SOURCES[name].schema, rows.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), sorted ascending with nulls first."""
    collected = [tuple(row) for row in rows.selectExpr(*columns).collect()]
    collected.sort(key=lambda row: [(value is not None, value) for value in row])
    return collected if len(columns) > 1 else [value for (value,) in collected]


def column_values_sorted_by(rows: DataFrame, sort_column: str, column: str) -> list:
    """Return the values of ``column`` sorted by ``sort_column``."""
    return [value for _, value in values(rows, sort_column, column)]


def make_lookup_entry(list_name: str, code: str, **attributes: str) -> dict:
    return {"list_name": list_name, "code": code, **attributes}


SCHOOL_DAYS = [f"2025-09-{day:02d}" for day in range(1, 31) if day % 7 not in (6, 0)]

LOOKUPS = [
    make_lookup_entry(
        "school",
        " sc1 ",
        name="North",
        school_level="High",
        cluster="Hill",
        title_i="T",
    ),
    make_lookup_entry(
        "school", "SC2", name="South", school_level="Middle", cluster="Lake"
    ),
    *(
        make_lookup_entry(
            "calendar", day, is_school_day="true", term="Q1", school_year="2025-26"
        )
        for day in SCHOOL_DAYS
    ),
    make_lookup_entry("calendar", "2025-09-06", is_school_day="false"),
    make_lookup_entry("facility", " f1", name="East"),
    make_lookup_entry("facility", "F2", name="West"),
    make_lookup_entry(
        "diagnosis", "J11.1", name="Flu", category="Airways", is_influenza="true"
    ),
    make_lookup_entry(
        "diagnosis", "I10", name="Pressure", category="Heart", is_influenza="false"
    ),
    make_lookup_entry("menu", "TEA", food_cost_pct="0.25"),
    make_lookup_entry("account", "51", department="Retail", is_revenue="true"),
    make_lookup_entry("account", "52", department="Café", is_revenue="true"),
    make_lookup_entry("account", "53", department="Auto Center", is_revenue="true"),
    make_lookup_entry(
        "processor", "ZELVOPAY", contract_fee_rate="0.0185", usual_lag_business_days="1"
    ),
    make_lookup_entry(
        "processor", "MIRETAB", contract_fee_rate="0.02", usual_lag_business_days="2"
    ),
    make_lookup_entry("processor", "ORVAULT", contract_fee_rate="0"),
]


def make_store(number: int, **changes: str) -> dict:
    return {
        "store_id": f"S{number}",
        "store_name": f"Store {number}",
        "city": f"Town {number}",
        "retail_store_no": f"0{number}",
        "cafe_location": f"nook-{number}",
        "auto_shop_code": f"A{number}",
        "gl_entity": f"60{number}",
        "card_merchant_id": f"55{number}",
        "cafe_merchant_id": f"QM-{number}",
        "sales_tax_rate": "0",
        **changes,
    }


STORES = [make_store(1), make_store(2)]

PRODUCTS = [
    {
        "sku": "7",
        "category": "Tools",
        "unit_cost": "6.00",
        "price_book": [{"effective_date": "2025-01-01", "price": "10.00"}],
        "auto_part_xref": [{"vendor_part_no": "KV-100"}],
    }
]


def make_student(number: int, **changes: str | None) -> dict:
    return {
        "student_id": number,
        "school_code": "SC1",
        "grade_level": "9",
        "enrollment_date": "2025-09-01",
        **changes,
    }


def make_attendance_row(
    number: int | None, day: str | None, status: str | None = "P", **changes: str | None
) -> dict:
    return {
        "student_id": number,
        "school_code": "SC1",
        "attendance_date": day,
        "attendance_status": status,
        **changes,
    }


def visit(
    id_suffix: object,
    day: str | None,
    dx_code: str | None = "I10",
    **changes: str | None,
) -> dict:
    defaults = {"facility_id": "F1", "patient_age": "30", "patient_sex": "F"}
    return {
        "encounter_id": f"V{id_suffix}",
        "encounter_date": day,
        "primary_dx_code": dx_code,
        **defaults,
        **changes,
    }


def make_pos_line(day: str, amount: str | None, **changes: str | None) -> dict:
    defaults = {
        "txn_id": "T1",
        "store_no": "01",
        "sku": "7",
        "qty": "1",
        "unit_price": "10.00",
        "tender_type": "CARD",
    }
    return {"txn_ts": f"{day}T10:00:00", "line_amount": amount, **defaults, **changes}


def make_work_order_line(wo_number: str, amount: str, **changes: str | None) -> dict:
    defaults = {
        "shop_code": "A1",
        "closed_at": "1/5/2026 3:42 PM",
        "line_no": "1",
        "payment_method": "VISA",
    }
    part_fields = {"line_type": "PART", "item_code": "KV-100", "qty": "1"}
    return {
        "wo_number": wo_number,
        "amount": amount,
        **part_fields,
        **defaults,
        **changes,
    }


def issue(wo_number: str, qty: int) -> dict:
    return {
        "item_no": "7",
        "location": "01",
        "movement_type": "AUTO_ISSUE",
        "qty": str(-qty),
        "reference": wo_number,
    }


def make_journal_line(
    day: str, credit: str, entity: str = "601", account: str = "51"
) -> dict:
    return {
        "entity": entity,
        "posting_date": day.replace("-", ""),
        "account": account,
        "debit": "0",
        "credit": credit,
    }


def make_bank_credit(
    post_date: str | None, memo: str | None, amount: str | None
) -> dict:
    return {"post_date": post_date, "description": memo, "amount": amount}
