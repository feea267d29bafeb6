"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the optimizer accurate
size statistics, which determine whether a later join can broadcast it.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallywright.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_root_lock = Lock()
_scoped_scratch_folder: ContextVar[Folder | None] = ContextVar(
    "workbench", default=None
)


def resolve_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the warehouse, if all executors can reach that."""
    spark_context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark_context.getCheckpointDir()
    ):
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not spark_context.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    return f"{warehouse_dir.rstrip('/')}/scratch"


@cache
def _create_scratch_root(spark: SparkSession, shared: str) -> Folder:
    return Folder(spark, Folder(spark, shared).make_temporary("tallywright"))


def _get_app_scratch_root(spark: SparkSession) -> Folder:
    with _scratch_root_lock:
        return _create_scratch_root(spark, resolve_shared_folder(spark))


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path, deleted when the application or the enclosing :func:`materialize_with_cleanup` ends."""
    return (
        _scoped_scratch_folder.get() or _get_app_scratch_root(spark)
    ) / f"{purpose}-{uuid4().hex[:12]}"


def temporary_folder(spark: SparkSession, purpose: str) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty directory and deletes it on exit."""
    return _get_app_scratch_root(spark).borrowed(purpose)


def write_and_read_back(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads from it."""
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage to avoid recomputation in plans that reuse or iterate over them."""
    return write_and_read_back(rows, scratch_location(rows.sparkSession, purpose))


def materialize_with_cleanup(
    spark: SparkSession,
    purpose: str,
    compute: Callable[[], DataFrame],
    location: str = "",
) -> DataFrame:
    """Materialize the result of ``compute``, then delete any intermediate tables it materialized."""
    location = location or scratch_location(spark, purpose)
    with temporary_folder(spark, f"{purpose}-steps") as intermediate_dir:
        token = _scoped_scratch_folder.set(Folder(spark, intermediate_dir))
        try:
            return write_and_read_back(compute(), location)
        finally:
            _scoped_scratch_folder.reset(token)


@contextmanager
def briefly_distilled(
    spark: SparkSession, purpose: str, compute: Callable[[], DataFrame]
) -> Iterator[DataFrame]:
    """Yield the result of :func:`materialize_with_cleanup` and delete its files on exit."""
    with temporary_folder(spark, purpose) as temp_dir:
        yield materialize_with_cleanup(spark, purpose, compute, f"{temp_dir}/rows")


@contextmanager
def briefly_stored(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so that a long-running job does not fill the disk.

    The yielded DataFrame is bound to ``spark``, which may differ from the session of ``rows``.
    """
    with temporary_folder(spark, "batch") as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
