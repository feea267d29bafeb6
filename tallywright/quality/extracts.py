"""Data quality checks and profiling for raw tables, before any transformation."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallywright.functions.labels import case_by_code
from tallywright.functions.literals import array, literal, named_struct
from tallywright.functions.parsing import iso_timestamp, us_timestamp
from tallywright.functions.sketches import distinct_estimate
from tallywright.functions.text import trim_lower, pad_sku, trim_upper
from tallywright.operators.duplicates import deduplicate_with_counts
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.session import run_in_parallel
from tallywright.sources.raw import RawTables
from tallywright.sources.schemas import NESTED_LISTS, SOURCES, ColumnParser

_TIMESTAMP_PARSERS = (iso_timestamp, us_timestamp)


def aggregate_per_column(
    df: DataFrame, table_name: str, aggs_by_column: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Return one row of aggregates per column, computed in a single table scan."""
    column_structs = (
        named_struct(
            table_name=literal(table_name), column_name=literal(column), **agg_exprs
        )
        for column, agg_exprs in aggs_by_column.items()
    )
    return df.selectExpr(f"inline({array(column_structs)})")


def _get_report_table_name(source: str) -> str:
    """Return the table name to report a source under. Nested lists use their parent table's name."""
    return NESTED_LISTS[source].parent if source in NESTED_LISTS else source


def _parse_failure_expr(column: str, parser: ColumnParser) -> str:
    """Build SQL that returns the raw value if parsing fails, an empty string if it succeeds, and null if missing."""
    return f"CASE WHEN {parser(column)} IS NOT NULL THEN '' WHEN trim({column}) <> '' THEN {column} END"


def unreadable_values(raw: RawTables, sources: Iterable[str]) -> DataFrame:
    """Count missing and unparseable values for each column with a declared format, with one example failure.

    Counting is much cheaper than parsing, so values are deduplicated first and each distinct value is parsed once.
    Timestamps rarely repeat, so they are parsed before deduplication.
    """

    def build_agg_exprs(position: int) -> dict[str, str]:
        count_where = f"coalesce(sum(copies) FILTER (WHERE place = {position} AND {{}}), 0)".format
        return {
            "value_count": count_where("true"),
            "missing": count_where("refusal IS NULL"),
            "unreadable": count_where("refusal <> ''"),
            "example": f"min(refusal) FILTER (WHERE place = {position} AND refusal <> '')",
        }

    def count_parse_failures(source: str) -> DataFrame:
        parsers = SOURCES[source].formats
        values_expr = array(
            (
                _parse_failure_expr(column, parser)
                if parser in _TIMESTAMP_PARSERS
                else column
            )
            for column, parser in parsers.items()
        )
        distinct_df = deduplicate_with_counts(
            project(raw[source], f"posexplode({values_expr}) AS (place, text)"),
            ["place", "text"],
        )
        failure_exprs = (
            (
                "text"
                if parser in _TIMESTAMP_PARSERS
                else _parse_failure_expr("text", parser)
            )
            for parser in parsers.values()
        )
        validated_df = extend(
            distinct_df, refusal=case_by_code("place", dict(enumerate(failure_exprs)))
        )
        return aggregate_per_column(
            validated_df,
            _get_report_table_name(source),
            {name: build_agg_exprs(position) for position, name in enumerate(parsers)},
        )

    return stack(
        run_in_parallel(
            raw.spark,
            count_parse_failures,
            [source for source in sources if SOURCES[source].formats],
        )
    )


def profile_columns(raw: RawTables, sources: Iterable[str]) -> DataFrame:
    """Compute exact null, blank and length statistics and an approximate distinct count for every raw column."""

    def build_agg_exprs(column: str) -> dict[str, str]:
        string_expr = f"CAST({column} AS STRING)"
        return {
            "row_count": "count(*)",
            "null_count": f"count_if({column} IS NULL)",
            "blank_count": f"count_if(trim({string_expr}) = '')",
            "max_length": f"max(length({string_expr}))",
            "distinct_values": distinct_estimate(column),
        }

    return stack(
        aggregate_per_column(
            raw[source],
            source,
            {column: build_agg_exprs(column) for column in SOURCES[source].columns},
        )
        for source in sources
    )


class CodeMapping(NamedTuple):
    """A raw column, its normalized code expression, and the reference table that should contain the code."""

    source: str
    column: str
    code: str
    parent: str
    parent_code: str


CODE_MAPPINGS = (
    CodeMapping(
        "attendance_daily", "student_id", "student_id", "students", "student_id"
    ),
    CodeMapping(
        "students",
        "school_code",
        trim_upper("school_code"),
        "school",
        trim_upper("code"),
    ),
    CodeMapping(
        "encounters",
        "facility_id",
        trim_upper("facility_id"),
        "facility",
        trim_upper("code"),
    ),
    CodeMapping(
        "retail_pos_lines",
        "store_no",
        "trim(store_no)",
        "store_xref",
        "retail_store_no",
    ),
    CodeMapping("retail_pos_lines", "sku", pad_sku("sku"), "products", pad_sku("sku")),
    CodeMapping(
        "cafe_shifts", "location", trim_lower("location"), "store_xref", "cafe_location"
    ),
    CodeMapping(
        "cafe_shift_sales", "item_code", trim_upper("item_code"), "menu", "code"
    ),
    CodeMapping(
        "auto_work_order_lines",
        "shop_code",
        "trim(shop_code)",
        "store_xref",
        "auto_shop_code",
    ),
    CodeMapping(
        "inventory_movements",
        "location",
        "trim(location)",
        "store_xref",
        "retail_store_no",
    ),
    CodeMapping("gl_journal", "entity", "trim(entity)", "store_xref", "gl_entity"),
    CodeMapping("gl_journal", "account", "trim(account)", "account", "code"),
)


def find_unmapped_codes(
    raw: RawTables, mappings: Iterable[CodeMapping] = CODE_MAPPINGS
) -> DataFrame:
    """Return each code missing from its reference table, with the number of raw rows that use it.

    Source rows (weight 1) and reference rows (weight 0) are unioned and aggregated together, so each table is
    scanned once.
    """
    structs_by_table: dict[str, list[str]] = defaultdict(list)
    for mapping in mappings:
        source_fields = {
            "table_name": literal(_get_report_table_name(mapping.source)),
            "column_name": literal(mapping.column),
        }
        structs_by_table[mapping.source].append(
            named_struct(
                **source_fields, code=f"CAST({mapping.code} AS STRING)", weight="1"
            )
        )
        structs_by_table[mapping.parent].append(
            named_struct(
                **source_fields,
                code=f"CAST({mapping.parent_code} AS STRING)",
                weight="0",
            )
        )
    code_dfs = run_in_parallel(
        raw.spark,
        lambda name: raw[name].selectExpr(f"inline({array(structs_by_table[name])})"),
        structs_by_table,
    )
    code_counts_df = summarize(
        stack(code_dfs),
        ["table_name", "column_name", "code"],
        row_count="sum(weight)",
        listed="min(weight) = 0",
    )
    return code_counts_df.filter("code IS NOT NULL AND NOT listed").drop("listed")
