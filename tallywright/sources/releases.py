"""Publish multiple tables atomically.

Each run writes to a new directory that no manifest references yet. Publishing adds a small numbered manifest
listing the run's tables, and readers use the manifest with the highest number. Nothing is overwritten or
deleted, so a run that fails or is interrupted at any point leaves the previous release intact::

    <root>/runs/20260105T020000-3fa1c2d4/...    the tables of one run
    <root>/releases/0000000007.json             the current release

Concurrent writers to the same root are not supported.
"""

import json
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallywright.sources.files import Folder

Manifest = dict[str, Any]

_MANIFEST_GLOB = "[0-9]*.json"


class TableNotPublishedError(LookupError):
    """Raised when a requested table is not in the current release."""


class ReleaseLog:
    """Append-only log of the releases published to one output location."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/releases")

    def new_run(self) -> str:
        """Return a unique directory path for a new run's tables."""
        return f"{self.root}/runs/{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"

    def publish(
        self,
        locations: Mapping[str, str],
        succeeding: Manifest | None = None,
        **metadata: Any,
    ) -> None:
        """Publish exactly the given tables as the current release, storing ``metadata`` in the manifest.

        When building on an earlier release, pass its manifest as ``succeeding``. Publishing then fails
        if another release has been published in the meantime.
        """
        release_number = (succeeding or self.current())["number"] + 1
        relative_paths = {
            name: self._relative(location) for name, location in locations.items()
        }
        manifest = {"number": release_number, "tables": relative_paths, **metadata}
        self._manifests.create(
            f"{release_number:010d}.json", json.dumps(manifest, indent=1).encode()
        )

    def current(self) -> Manifest:
        """Return the current manifest, or one with no tables if nothing has been published."""
        latest_name = self._manifests.last_name(_MANIFEST_GLOB)
        return (
            self._manifest(latest_name) if latest_name else {"number": 0, "tables": {}}
        )

    def history(self) -> Iterator[Manifest]:
        """Iterate over all manifests, newest first."""
        return map(self._manifest, reversed(self._manifests.names(_MANIFEST_GLOB)))

    def locations(self) -> dict[str, str]:
        """Return the location of each table in the current release."""
        return self.current()["tables"]

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table from the current release."""
        location = self.locations().get(name)
        if location is None:
            raise TableNotPublishedError(f"{name} is not published in {self.root}")
        return self.spark.read.parquet(location)

    def read_all(self) -> dict[str, DataFrame]:
        """Read all tables in the current release as a consistent snapshot. Every table must be Parquet."""
        return {
            name: self.spark.read.parquet(location)
            for name, location in self.locations().items()
        }

    def create_views(self, prefix: str = "") -> list[str]:
        """Register temp views for the current Parquet tables whose names start with ``prefix``, stripping it."""
        views = {
            name.removeprefix(prefix): path
            for name, path in self.locations().items()
            if name.startswith(prefix)
        }
        for name, location in views.items():
            self.spark.read.parquet(location).createOrReplaceTempView(f"`{name}`")
        return list(views)

    def superseded(self, keep: int = 2) -> list[str]:
        """Return older table locations that none of the latest ``keep`` releases reference, for a retention job."""
        if keep < 1:
            raise ValueError("The current release is always kept.")
        release_locations = [manifest["tables"].values() for manifest in self.history()]
        return sorted(
            set().union(*release_locations[keep:]).difference(*release_locations[:keep])
        )

    def _relative(self, location: str) -> str:
        if not location.startswith(f"{self.root}/"):
            raise ValueError(f"{location} lies outside {self.root}")
        return location.removeprefix(f"{self.root}/")

    def _manifest(self, file_name: str) -> Manifest:
        manifest = json.loads(self._manifests.read(file_name))
        return {
            **manifest,
            "tables": {
                name: f"{self.root}/{path}" for name, path in manifest["tables"].items()
            },
        }
