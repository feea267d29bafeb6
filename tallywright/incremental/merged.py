"""Exactly-once merges of deliveries into a stored table.

A merge writes the changed data to a new directory, then commits by publishing a release that records the delivery id
and lists the new directory alongside the unchanged ones. Readers see the previous snapshot until the commit, and an
interrupted merge can safely be retried.

Each committed merge also writes a receipt: an empty marker file whose name encodes the delivery, the run and its logs.
This lets a single directory listing replace reading every manifest.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallywright.operators.duplicates import get_first_per_key
from tallywright.operators.frames import extend, stack
from tallywright.operators.joins import look_up
from tallywright.session import run_in_parallel
from tallywright.sources.files import Folder
from tallywright.sources.releases import Manifest, TableNotPublishedError, ReleaseLog

Transform = Callable[[DataFrame], DataFrame]
DeliveryId = int | str

# Broadcast up to this many changed keys when joining to the existing rows. Above it, both sides are shuffled.
MAX_BROADCAST_KEYS = 200_000


def partition_by_month(date_column: str) -> str:
    """Return a SQL expression that partitions by calendar month (yyyyMM), with null dates in partition 0."""
    return f"coalesce(year({date_column}) * 100 + month({date_column}), 0)"


@dataclass(frozen=True)
class MergeRule:
    """Defines how a delivery is merged into a table.

    ``changes`` transforms the delivery into rows to union with the existing data, and ``combine`` reduces that union
    to one row per key. Each entry in ``logs`` selects rows to append to the named log in the same commit.

    What a merge writes depends on which field is set:

    * ``partition``, an integer expression over the key: only the affected partitions.
    * ``key``, for updates scattered across the table: only the affected rows, as a merge-on-read layer.
    * Neither: the whole table.
    """

    changes: Transform
    combine: Transform
    partition: str | None = None
    logs: Mapping[str, Transform] = field(default_factory=dict)
    key: Sequence[str] = ()


class _MergeResult(NamedTuple):
    """The writer for a run's ``table`` output, the table's paths after the merge, and manifest metadata."""

    writer: DataFrameWriter
    tables: Mapping[str, str]
    notes: Mapping[str, Any]


class MergedTable:
    """An incrementally merged table stored under ``root``, together with its delivery logs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._releases = ReleaseLog(spark, root)
        self._receipts = Folder(spark, f"{self._releases.root}/receipts")

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        release = self._releases.current()
        if "schema" not in release:
            raise TableNotPublishedError(
                f"Nothing has been merged into {self._releases.root}"
            )
        if "key" not in release:
            return self._scan(release["tables"].values(), release)
        return _get_latest_records(
            [self._scan([path], release) for path in release["tables"].values()],
            release["key"],
        )

    def log(self, name: str) -> DataFrame:
        """Read the rows written to the named log by all committed merges."""
        run_ids = [
            run_id for _, run_id, *log_names in self._merges() if name in log_names
        ]
        if not run_ids:
            raise TableNotPublishedError(
                f"No merge into {self._releases.root} has logged {name}"
            )
        return self.spark.read.parquet(
            *(f"{self._releases.root}/runs/{run_id}/{name}" for run_id in run_ids)
        )

    def last_delivery(self) -> DeliveryId | None:
        """Return the id of the most recently merged delivery, or None if there is none."""
        return self._releases.current().get("delivery")

    def has(self, delivery_id: DeliveryId) -> bool:
        """Return whether this delivery has already been merged."""
        return _hash_delivery_id(delivery_id) in (
            digest for digest, *_ in self._merges()
        )

    def merge(self, delivery_id: DeliveryId, df: DataFrame, rule: MergeRule) -> None:
        """Merge a delivery. The caller must check that it is new and should materialize ``df``, which is reread."""
        previous = self._releases.current()
        run_dir = self._releases.new_run()
        result = (self._new_layer if rule.key else self._new_partitions)(
            rule.changes(df), rule, previous, run_dir
        )
        writers = {
            "table": result.writer,
            **{name: transform(df).write for name, transform in rule.logs.items()},
        }
        run_in_parallel(
            self.spark, lambda name: writers[name].parquet(f"{run_dir}/{name}"), writers
        )
        self._releases.publish(
            result.tables,
            succeeding=previous,
            delivery=delivery_id,
            run=run_dir.removeprefix(f"{self._releases.root}/"),
            logs=list(rule.logs),
            **result.notes,
        )
        for receipt in reversed(self._owed_receipts()):
            self._receipts.create(receipt, b"")

    def _new_partitions(
        self, changes: DataFrame, rule: MergeRule, previous: Manifest, run_dir: str
    ) -> _MergeResult:
        partitions = _get_affected_partitions(changes, rule.partition)
        if existing_paths := [
            previous["tables"][part]
            for part in partitions
            if part in previous["tables"]
        ]:
            changes = stack([changes, self._scan(existing_paths, previous)])
        merged = rule.combine(changes)
        writer = (
            extend(merged, part=rule.partition).write.partitionBy("part")
            if rule.partition
            else merged.write
        )
        paths = {
            **previous["tables"],
            **{part: f"{run_dir}/{part}" for part in partitions},
        }
        return _MergeResult(writer, paths, {"schema": merged.schema.jsonValue()})

    def _new_layer(
        self, changes: DataFrame, rule: MergeRule, previous: Manifest, run_dir: str
    ) -> _MergeResult:
        """Build a layer of the changed rows, compacting into it the newest layers that are at most twice its size.

        Layer sizes at least halve from old to new, so the layer count and write amplification stay logarithmic.
        """
        changed_keys = changes.select(*rule.key).distinct()
        size = changed_keys.count()
        layer_sizes = list(previous.get("layer_sizes", []))
        if size <= MAX_BROADCAST_KEYS:
            changed_keys = changed_keys.hint("broadcast")
        while layer_sizes and layer_sizes[-1] <= 2 * size:
            size += layer_sizes.pop()
        retained = dict(list(previous["tables"].items())[: len(layer_sizes)])

        def read_rows_to_merge(name: str) -> DataFrame:
            layer = self._scan([previous["tables"][name]], previous)
            return (
                look_up(layer, changed_keys, rule.key, "semi", match_nulls=True)
                if name in retained
                else layer
            )

        if previous["tables"]:
            changes = stack(
                [
                    changes,
                    _get_latest_records(
                        list(map(read_rows_to_merge, previous["tables"])), rule.key
                    ),
                ]
            )
        merged = rule.combine(changes)
        metadata = {
            "schema": merged.schema.jsonValue(),
            "key": list(rule.key),
            "layer_sizes": [*layer_sizes, size],
        }
        return _MergeResult(
            merged.write,
            {**retained, f"layer-{len(layer_sizes)}": f"{run_dir}/table"},
            metadata,
        )

    def _merges(self) -> list[list[str]]:
        """Return ``[delivery hash, run id, *log names]`` for each committed merge."""
        return [
            receipt.split(".")
            for receipt in {*self._owed_receipts(), *self._receipts.names("[!_.]*")}
        ]

    def _owed_receipts(self) -> list[str]:
        """Return the missing receipts, newest first, of recent merges that committed but have not written one."""
        receipts = (
            ".".join(
                [
                    _hash_delivery_id(release["delivery"]),
                    release["run"].removeprefix("runs/"),
                    *release["logs"],
                ]
            )
            for release in self._releases.history()
        )
        return list(
            takewhile(lambda receipt: not self._receipts.names(receipt), receipts)
        )

    def _scan(self, paths: Iterable[str], release: Manifest) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(release["schema"])).parquet(
            *paths
        )


def _hash_delivery_id(delivery_id: DeliveryId) -> str:
    return sha256(repr(delivery_id).encode()).hexdigest()[:32]


def _get_latest_records(layers: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Return each key's row from the newest layer containing it. The base layer, the largest, is only anti-joined."""
    base_df, *delta_layers = layers
    if not delta_layers:
        return base_df
    deltas_df = stack(
        extend(layer, _layer=str(index)) for index, layer in enumerate(delta_layers)
    )
    latest_df = get_first_per_key(deltas_df, key, ["_layer DESC"]).drop("_layer")
    return stack(
        [
            look_up(base_df, deltas_df.select(*key), key, "anti", match_nulls=True),
            latest_df,
        ]
    )


def _get_affected_partitions(
    changes: DataFrame, partition_expr: str | None
) -> list[str]:
    """Return the paths of the partitions affected by ``changes``, relative to the run directory."""
    if partition_expr is None:
        return ["table"]
    return [
        f"table/part={row.part}"
        for row in changes.selectExpr(f"{partition_expr} AS part").distinct().collect()
    ]
