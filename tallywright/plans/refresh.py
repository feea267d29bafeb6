"""Scheduled refresh: load, build and validate the domains, then export them and publish atomically."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywright.functions.literals import literal
from tallywright.operators.frames import project, stack
from tallywright.plans import exports
from tallywright.plans.builds import DOMAINS, Build, Domain, build
from tallywright.plans.loading import open_input
from tallywright.session import run_in_parallel
from tallywright.sources.raw import RawTables
from tallywright.sources.releases import ReleaseLog
from tallywright.sources.scratch import write_and_read_back

log = logging.getLogger(__name__)

EXPORTS = {
    "attendance": ("dashboard", exports.export_dashboard),
    "diagnosis": ("explorer", exports.export_explorer),
    "retail": ("weekly_report", exports.export_weekly_report),
}


@dataclass(eq=False)
class RefreshBlockedError(Exception):
    """Raised when a refresh completes but publishes nothing because some domains failed their checks."""

    domains: Sequence[str]
    run_record: DataFrame

    def __str__(self) -> str:
        return f"Nothing was published, because of failed checks in: {', '.join(self.domains)}"


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    domains: Sequence[Domain] = tuple(DOMAINS.values()),
    run_id: str | None = None,
) -> DataFrame:
    """Refresh the domains and return the run record; raise :class:`RefreshBlockedError` if any fails its checks.

    Tables in the release are named ``<domain>/<table>`` and ``<export>/<dataset>``. Domains that are not part
    of this refresh keep their existing tables.

    ``run_id`` can be, for example, a scheduler's logical date. An interrupted refresh that is restarted with
    the same id reuses the completed domain builds, so their input must not have changed. Once a refresh has
    completed, whether published or blocked, the next one with that id rebuilds everything.
    """
    release_log = ReleaseLog(spark, output_dir)
    run_dir = release_log.new_run()
    run_id = run_id or run_dir.rpartition("/")[2]
    raw = open_input(
        spark, input_dir, [domain.name for domain in domains], warehouse=run_dir
    )
    raw.require(
        [name for domain in domains for name in (*domain.sources, *domain.lists)]
    )
    builds = build_domains(raw, output_dir, domains, run_id)
    failed_domains = [name for name, result in builds.items() if not result.passed]

    paths_by_group = {name: result.locations for name, result in builds.items()}
    if not failed_domains:
        paths_by_group |= run_in_parallel(
            spark,
            lambda domain: _export_domain(domain, raw, builds[domain.name], run_dir),
            domains,
        )
    run_record = write_and_read_back(
        _build_run_record(spark, builds, published=not failed_domains),
        f"{run_dir}/run_record",
    )
    if not failed_domains:
        previous_release = release_log.current()
        retained_paths = {
            name: path
            for name, path in previous_release["tables"].items()
            if name.partition("/")[0] not in paths_by_group
        }
        new_paths = {
            f"{group}/{name}": path
            for group, paths in paths_by_group.items()
            for name, path in paths.items()
        }
        release_log.publish(
            {**retained_paths, **new_paths, "run_record": f"{run_dir}/run_record"},
            succeeding=previous_release,
            run_id=run_id,
        )
    _get_run_completions(spark, output_dir, run_id).publish(
        {}, run_record=f"{run_dir}/run_record", blocked=failed_domains
    )
    if failed_domains:
        raise RefreshBlockedError(failed_domains, run_record)
    return run_record


def _get_run_completions(
    spark: SparkSession, output_dir: str, run_id: str
) -> ReleaseLog:
    """Return the log of completed refreshes for this run id."""
    return ReleaseLog(spark, f"{str(output_dir).rstrip('/')}/builds/{run_id}")


def build_domains(
    raw: RawTables, output_dir: str, domains: Sequence[Domain], run_id: str
) -> dict[str, Build]:
    """Build and validate the domains, reusing any that this run has already completed. Nothing is published."""
    completion_log = _get_run_completions(raw.spark, output_dir, run_id)
    build_dir = f"{completion_log.root}/{completion_log.current()['number'] + 1}"

    def get_or_build(domain: Domain) -> Build:
        build_log = ReleaseLog(raw.spark, f"{build_dir}/{domain.name}")
        manifest = build_log.current()
        if manifest["tables"]:
            log.info("%s was already built in run %s", domain.name, run_id)
            return Build(
                manifest["tables"],
                manifest["failed_checks"],
                manifest["unreadable_values"],
            )
        result = build(domain, raw, build_log.new_run())
        build_log.publish(
            result.locations,
            failed_checks=result.failed_checks,
            unreadable_values=result.unreadable_values,
        )
        return result

    results = run_in_parallel(raw.spark, get_or_build, domains)
    return {
        domain.name: result for domain, result in zip(domains, results, strict=True)
    }


def _export_domain(
    domain: Domain, raw: RawTables, build_result: Build, run_dir: str
) -> tuple[str, dict[str, str]]:
    """Write a domain's export from its stored marts."""
    export_name, export_fn = EXPORTS[domain.name]
    marts = {
        mart: raw.spark.read.parquet(build_result.locations[mart])
        for mart in (*domain.marts, *domain.extras)
    }
    return export_name, export_fn(
        domain.tables(raw).using(marts), f"{run_dir}/{export_name}"
    )


def _build_run_record(
    spark: SparkSession, builds: Mapping[str, Build], published: bool
) -> DataFrame:
    return stack(
        project(
            spark.read.schema("row_count BIGINT").parquet(
                result.locations["control_totals"]
            ),
            domain=literal(name),
            marts="CAST(count(*) AS INT)",
            mart_rows="sum(row_count)",
            failed_checks=f"{result.failed_checks}L",
            unreadable_values=f"{result.unreadable_values}L",
            passed=literal(result.passed),
            published=literal(published),
        )
        for name, result in builds.items()
    )
