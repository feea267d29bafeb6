"""Registry of queries that run on a directory of raw tables, keyed by name. Each takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywright.attendance import queries as attendance
from tallywright.diagnosis import queries as diagnosis
from tallywright.incremental import queries as incremental
from tallywright.models import queries as models
from tallywright.plans import queries as plans
from tallywright.quality import queries as quality
from tallywright.retail import queries as retail

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (attendance, diagnosis, retail, quality, plans, incremental, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
}
