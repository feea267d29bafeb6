"""Schemas of the raw tables and the parsers for their string columns."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from tallywright.functions.parsing import (
    compact_date,
    currency,
    grade,
    integer,
    iso_date,
    iso_timestamp,
    money,
    rate,
    us_date,
    us_timestamp,
)

ColumnParser = Callable[[str], str]


@dataclass(frozen=True)
class Source:
    """Schema of a raw table. Columns are strings unless overridden in ``types``.

    ``formats`` maps each column that must be parseable to its parser. Staging uses these parsers to convert
    the columns, and the pre-publish quality gate counts the values that they fail to parse. No build reads
    the ``optional`` columns, so they may be missing from the input.
    """

    columns: tuple[str, ...]
    formats: Mapping[str, ColumnParser] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> set[str]:
        return set(self.columns) - set(self.optional)

    def type_of(self, column: str) -> str:
        return self.types.get(column, "STRING")

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {self.type_of(column)}" for column in self.columns)

    def typed(self, column: str) -> str:
        """Return the SQL expression that parses a column using its declared format."""
        return self.formats[column](column)


@dataclass(frozen=True)
class NestedList:
    """Detail rows delivered either as a separate table or as an array column of a parent table."""

    parent: str
    column: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class CodeList:
    """A small lookup table delivered either in the combined ``lookups`` table or as a separate file.

    A separate file may use ``code_header`` and ``name_header`` as aliases for ``code`` and ``name``.
    """

    file_name: str
    code_header: str
    name_header: str
    attributes: tuple[str, ...]


def _make_source(
    columns: str,
    types: Mapping[str, str] | None = None,
    optional: str = "",
    **parsers: ColumnParser,
) -> Source:
    return Source(tuple(columns.split()), parsers, types or {}, tuple(optional.split()))


def _struct_array_type(fields: str) -> str:
    return f"ARRAY<STRUCT<{', '.join(f'{name}: STRING' for name in fields.split())}>>"


SOURCES = {
    "students": _make_source(
        "student_id first_name last_name school_code grade_level enrollment_date withdrawal_date",
        {"student_id": "BIGINT"},
        optional="first_name last_name",
        grade_level=grade,
        enrollment_date=iso_date,
        withdrawal_date=iso_date,
    ),
    "attendance_daily": _make_source(
        "student_id school_code attendance_date attendance_status absence_type source_system extract_ts",
        {"student_id": "BIGINT"},
        attendance_date=iso_date,
        extract_ts=iso_timestamp,
    ),
    # A visit with an unparseable date is flagged and rejected; it does not block publishing.
    "encounters": _make_source(
        "encounter_id facility_id encounter_date patient_age patient_sex encounter_type primary_dx_code "
        "source_system extract_ts",
        optional="source_system",
        patient_age=integer,
    ),
    "store_xref": _make_source(
        "store_id store_name city retail_store_no cafe_location auto_shop_code gl_entity card_merchant_id "
        "cafe_merchant_id sales_tax_rate",
        sales_tax_rate=rate,
    ),
    "retail_pos_lines": _make_source(
        "txn_id store_no register_no txn_ts sku item_description qty unit_price line_discount line_amount "
        "tender_type",
        register_no=integer,
        txn_ts=iso_timestamp,
        qty=integer,
        unit_price=money,
        line_discount=money,
        line_amount=money,
    ),
    "cafe_shifts": _make_source(
        "location business_date shift card_total cash_total batch_date closed_by item_sales",
        {"item_sales": _struct_array_type("item_code item_name qty_sold gross_sales")},
        business_date=us_date,
        batch_date=us_date,
        card_total=money,
        cash_total=money,
    ),
    "cafe_shift_sales": _make_source(
        "location business_date shift item_code item_name qty_sold gross_sales",
        qty_sold=integer,
        gross_sales=money,
    ),
    "auto_work_order_lines": _make_source(
        "wo_number shop_code closed_at line_no line_type item_code description qty amount payment_method",
        closed_at=us_timestamp,
        line_no=integer,
        qty=integer,
        amount=currency,
    ),
    "inventory_movements": _make_source(
        "item_no location movement_type movement_date qty reference",
        movement_date=iso_date,
        qty=integer,
    ),
    "gl_journal": _make_source(
        "entity posting_date account account_name description debit credit source",
        optional="account_name",
        posting_date=compact_date,
        debit=money,
        credit=money,
    ),
    "bank_transactions": _make_source(
        "post_date description amount type",
        optional="type",
        post_date=iso_date,
        amount=money,
    ),
    "products": _make_source(
        "sku description category unit_cost list_price price_book auto_part_xref",
        {
            "price_book": _struct_array_type("effective_date price"),
            "auto_part_xref": _struct_array_type("vendor_part_no last_updated_by"),
        },
        unit_cost=money,
        list_price=money,
    ),
    "price_book": _make_source(
        "sku effective_date price", effective_date=iso_date, price=money
    ),
    "auto_part_xref": _make_source(
        "sku vendor_part_no last_updated_by", optional="last_updated_by"
    ),
    "lookups": _make_source(
        "list_name code name school_level cluster title_i school_year term is_school_day day_of_week "
        "facility_type city county category is_influenza menu_price food_cost_pct department is_revenue "
        "contract_fee_rate usual_lag_business_days body"
    ),
}

NESTED_LISTS = {
    "cafe_shift_sales": NestedList(
        "cafe_shifts", "item_sales", ("location", "business_date", "shift")
    ),
    "price_book": NestedList("products", "price_book", ("sku",)),
    "auto_part_xref": NestedList("products", "auto_part_xref", ("sku",)),
}

CODE_LISTS = {
    "school": CodeList(
        "schools", "school_code", "school_name", ("school_level", "cluster", "title_i")
    ),
    "calendar": CodeList(
        "calendar", "calendar_date", "name", ("school_year", "term", "is_school_day")
    ),
    "facility": CodeList(
        "facilities",
        "facility_id",
        "facility_name",
        ("facility_type", "city", "county"),
    ),
    "diagnosis": CodeList(
        "diagnoses", "icd10_code", "description", ("category", "is_influenza")
    ),
    "menu": CodeList(
        "cafe_menu", "item_code", "item_name", ("menu_price", "food_cost_pct")
    ),
    "account": CodeList(
        "accounts", "account", "account_name", ("department", "is_revenue")
    ),
    "processor": CodeList(
        "processors",
        "processor",
        "description",
        ("contract_fee_rate", "usual_lag_business_days"),
    ),
    "surveillance": CodeList("surveillance", "file_name", "name", ("body",)),
}
