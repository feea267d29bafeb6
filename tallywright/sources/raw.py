"""Access raw tables by name, regardless of their input format."""

from collections.abc import Callable, Collection, Iterable, Mapping
from contextlib import suppress
from copy import copy
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallywright.functions.literals import literal
from tallywright.session import run_in_parallel
from tallywright.sources.csv_files import LOAD_ORDER
from tallywright.sources.parquet_layout import find_missing_columns
from tallywright.sources.schemas import CODE_LISTS, NESTED_LISTS, SOURCES

# Alternative table and column names used when each source is delivered as a separate flat file.
_TABLE_ALIASES = {"cafe_shifts": "cafe_shift_tenders"}
_COLUMN_ALIASES = {"auto_part_xref": {"sku": "store_sku"}}

MissingColumnsLookup = Callable[[str], set[str]]


class MissingSourceError(LookupError):
    """Raised when required raw tables or columns are missing.

    ``missing`` maps each affected table to its sorted missing columns, or to an empty list if the table is absent.
    """

    def __init__(self, missing: Mapping[str, Iterable[str]]):
        self.missing = {table: sorted(columns) for table, columns in missing.items()}
        super().__init__(self.missing)

    def __str__(self) -> str:
        return " ".join(
            f"The raw table {table} {'has no column ' + ', '.join(columns) if columns else 'was not delivered'}."
            for table, columns in self.missing.items()
        )


class RawTables:
    """The raw tables of one delivery, conformed to their declared schemas.

    ``raw["encounters"]`` returns a table, ``raw["price_book"]`` an exploded nested list (with ``entry_no``
    giving the entry order), and ``raw["school"]`` a code list with ``code``, ``name`` and its attribute columns.

    ``get_missing_columns`` returns the declared columns that are missing from any file of a table.
    Extra columns and column order are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        available_tables: Collection[str],
        read_table: Callable[[str], DataFrame],
        get_missing_columns: MissingColumnsLookup = lambda _: set(),
    ):
        self.spark = spark
        self._delivered = available_tables
        self._read = read_table
        self._lacking = cache(get_missing_columns)
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        """Load ``<data_dir>/<table>.parquet`` tables, with nested lists as arrays and code lists in ``lookups``."""

        @cache
        def read_table(name: str) -> DataFrame:
            try:
                return spark.read.schema(SOURCES[name].schema).parquet(
                    f"{data_dir}/{name}.parquet"
                )
            except AnalysisException as error:
                if error.getCondition() == "PATH_NOT_FOUND":
                    raise MissingSourceError({name: []}) from error
                raise

        def get_missing_columns(name: str) -> set[str]:
            if not (files := read_table(name).inputFiles()):
                raise MissingSourceError({name: []})
            return find_missing_columns(
                read_table(name), f"{data_dir}/{name}.parquet", files
            )

        return cls(
            spark, SOURCES.keys() - NESTED_LISTS.keys(), read_table, get_missing_columns
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, dfs: Mapping[str, DataFrame]
    ) -> "RawTables":
        """Wrap existing DataFrames, such as loaded CSV extracts. Array columns may be JSON strings."""
        dfs = {
            name: _apply_column_aliases(df, _COLUMN_ALIASES.get(name, {}))
            for name, df in dfs.items()
        }
        for name, alias in _TABLE_ALIASES.items():
            if alias in dfs:
                dfs.setdefault(name, dfs[alias])
        flattened_columns = {
            nested.column for name, nested in NESTED_LISTS.items() if name in dfs
        }

        def get_expected_types(name: str) -> dict[str, str]:
            source = SOURCES[name]
            return {
                column: source.type_of(column)
                for column in source.columns
                if column not in flattened_columns
            }

        def read_table(name: str) -> DataFrame:
            return (
                _conform_to_schema(dfs[name], get_expected_types(name))
                if name in SOURCES
                else dfs[name]
            )

        return cls(
            spark,
            dfs.keys(),
            read_table,
            lambda name: get_expected_types(name).keys() - dfs[name].columns,
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._find(name)
        return self._tables[name]

    def replacing(self, **tables: DataFrame) -> "RawTables":
        """Return a copy with the given tables replaced."""
        updated = copy(self)
        updated._tables = self._tables | tables
        return updated

    def require(self, names: Collection[str]) -> None:
        """Validate that the given tables exist and that every file has the required columns.

        Raises a single :class:`MissingSourceError` listing everything that is missing.
        """

        def prefetch_missing_columns(table: str) -> None:
            with suppress(MissingSourceError):
                self._lacking(table)

        run_in_parallel(
            self.spark,
            prefetch_missing_columns,
            SOURCES.keys() & self._delivered & set(map(self._holder, names)),
        )
        missing: dict[str, set[str]] = {}
        for name in names:
            try:
                self._find(name)
            except MissingSourceError as error:
                for table, columns in error.missing.items():
                    missing.setdefault(table, set()).update(columns)
        if missing:
            raise MissingSourceError(missing)

    def _holder(self, name: str) -> str:
        """Resolve a logical table name to the source table expected to contain its rows."""
        if name in CODE_LISTS:
            file_name = CODE_LISTS[name].file_name
            return (
                "lookups"
                if file_name not in self._delivered and "lookups" in self._delivered
                else file_name
            )
        return (
            NESTED_LISTS[name].parent
            if name in NESTED_LISTS and name not in self._delivered
            else name
        )

    def _find(self, name: str) -> DataFrame:
        if (source_table := self._holder(name)) not in self._delivered:
            raise MissingSourceError({source_table: []})
        if name in CODE_LISTS:
            return self._code_list(name, source_table)
        df = self._with_columns(source_table, SOURCES[source_table].required)
        if name not in NESTED_LISTS:
            return df
        if source_table == name:
            order_expr = (
                LOAD_ORDER
                if LOAD_ORDER in df.columns
                else "monotonically_increasing_id()"
            )
            return df.selectExpr("*", f"{order_expr} AS entry_no").drop(LOAD_ORDER)
        nested = NESTED_LISTS[name]
        exploded_df = df.selectExpr(
            *nested.parent_columns, f"posexplode({nested.column}) AS (entry_no, entry)"
        )
        return exploded_df.selectExpr(*nested.parent_columns, "entry.*", "entry_no")

    def _with_columns(self, table: str, required_columns: Iterable[str]) -> DataFrame:
        if missing := self._lacking(table).intersection(required_columns):
            raise MissingSourceError({table: missing})
        return self._read(table)

    def _code_list(self, name: str, source_table: str) -> DataFrame:
        spec = CODE_LISTS[name]
        columns = ("code", "name", *spec.attributes)
        if source_table == "lookups":
            lookups_df = self._with_columns(
                source_table, ("list_name", "code", *spec.attributes)
            )
            return lookups_df.filter(f"list_name = {literal(name)}").selectExpr(
                *columns
            )
        df = _apply_column_aliases(
            self._read(source_table),
            {"code": spec.code_header, "name": spec.name_header},
        )
        if missing := {"code", *spec.attributes}.difference(df.columns):
            raise MissingSourceError({source_table: missing})
        return _conform_to_schema(df, dict.fromkeys(columns, "STRING"))


def _apply_column_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(
        {alias: column for column, alias in aliases.items() if column not in df.columns}
    )


def _conform_to_schema(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Select the declared columns and cast them to their declared types, filling missing columns with null."""
    actual_types = dict(df.dtypes)

    def build_cast_expr(column: str, data_type: str) -> str:
        if data_type.startswith("ARRAY") and actual_types.get(column) == "string":
            return f"from_json({column}, {literal(data_type)}, map('mode', 'FAILFAST'))"
        return (
            f"try_cast({column if column in actual_types else 'NULL'} AS {data_type})"
        )

    cast_exprs = [
        f"{build_cast_expr(column, data_type)} AS {column}"
        for column, data_type in expected_types.items()
    ]
    return df.selectExpr(*cast_exprs, *(actual_types.keys() & {LOAD_ORDER}))
