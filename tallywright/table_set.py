"""Expose a domain's tables as attributes that are built lazily on first access."""

from collections import defaultdict
from collections.abc import Callable, Mapping
from threading import Lock
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from tallywright.session import run_in_parallel
from tallywright.sources.raw import RawTables
from tallywright.sources.scratch import materialize, write_and_read_back


class TableSet:
    """The tables derived from one delivery of raw data.

    Tables are lazy DataFrames by default. Those passed to :meth:`keeping` or :meth:`storing` are
    materialized on first access, and downstream tables read the materialized copy.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw
        self.spark = raw.spark
        self._tables: dict[str, DataFrame] = {}
        self._locations: dict[str, str | None] = {}
        self._building: dict[str, Lock] = defaultdict(Lock)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, *settings: Any) -> Self:
        """Create a table set from a directory of raw Parquet tables."""
        return cls(RawTables.from_parquet(spark, data_dir), *settings)

    def keeping(self, *names: str) -> Self:
        """Mark tables for materialization in scratch storage, so that each is computed only once from now on."""
        for name in names:
            if not self.is_written(name):
                with self._building[name]:
                    if not self.is_written(name):
                        self._tables.pop(name, None)
                        self._locations[name] = None
        return self

    def storing(self, locations: Mapping[str, str]) -> Self:
        """Mark tables for materialization at the given locations."""
        self._locations.update(locations)
        return self

    def using(self, tables: Mapping[str, DataFrame]) -> Self:
        """Use precomputed tables, such as those from a published release, instead of building them."""
        self.keeping(*tables)._tables.update(tables)
        return self

    def is_written(self, name: str) -> bool:
        """Return whether the table is materialized or marked for materialization."""
        return name in self._locations

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def together(self, *names: str) -> list[DataFrame]:
        """Return the named tables, running any required writes in parallel."""
        run_in_parallel(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._tables],
        )
        return [self[name] for name in names]

    def _resolve(self, name: str, define: Callable[[Self], DataFrame]) -> DataFrame:
        with self._building[name]:
            if name not in self._tables:
                self._tables[name] = self._written_if_asked(name, define(self))
            return self._tables[name]

    def _written_if_asked(self, name: str, df: DataFrame) -> DataFrame:
        if location := self._locations.get(name):
            return write_and_read_back(df, location)
        is_alias = any(
            df is self._tables.get(other_name) for other_name in list(self._locations)
        )
        return materialize(df, name) if self.is_written(name) and not is_alias else df


def table(define: Callable[[Any], DataFrame]) -> property:
    """Turn a :class:`TableSet` method into a property that lazily builds the table of the same name."""
    return property(
        lambda table_set: table_set._resolve(define.__name__, define),
        doc=define.__doc__,
    )
