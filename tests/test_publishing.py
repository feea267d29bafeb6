"""Test builds, refreshes and exports with valid and invalid input extracts."""

import csv
import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallywright import cli
from tallywright.plans import exports
from tallywright.plans.builds import ATTENDANCE, DIAGNOSIS, DOMAINS
from tallywright.plans.refresh import RefreshBlockedError, refresh
from tallywright.sources.files import Folder
from tallywright.sources.releases import TableNotPublishedError, ReleaseLog
from tallywright.sources.single_files import (
    UnreachableStorageError,
    write_single_csv_per_partition,
)
from tests.builders import SCHOOL_DAYS, make_df, values
from tests.clean_delivery import write_extracts

CONFLICTING_ATTENDANCE_ROW = f"1,SC1,{SCHOOL_DAYS[0]},A,,ROLL,"
INVALID_AGE_ROW = "V3,F1,2026-01-05,old,M,Booked,I10,CHART,"


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refresh")
    assert (
        cli.main(
            [
                "refresh",
                "--input",
                write_extracts(base_dir / "in"),
                "--output",
                f"{base_dir}/out",
            ]
        )
        == cli.DONE
    )
    return ReleaseLog(spark, f"{base_dir}/out")


def read_lines(location, pattern):
    return [
        line
        for file in sorted(Path(location).glob(pattern))
        for line in file.read_text("utf-8").splitlines()
    ]


def test_successful_refresh_publishes_all_marts_and_exports_in_one_release(
    spark, release
):
    assert values(
        release.read("run_record"), "domain", "marts", "passed", "published"
    ) == [
        ("attendance", 5, True, True),
        ("diagnosis", 7, True, True),
        ("retail", 10, True, True),
    ]
    published = release.locations()
    assert {
        f"{domain.name}/{mart}" for domain in DOMAINS.values() for mart in domain.marts
    } <= published.keys()
    release.create_views("retail/")
    exceptions = values(spark.table("exception_ledger"), "exception_type", "amount")
    assert exceptions == [("missing", 5), ("price_mismatch", 2)]
    sources = values(spark.table("explained_exceptions"), "likely_source")
    assert len(sources) == 2 and "Store registers (price update)" in sources
    assert values(spark.table("check_results"), "passed") == [True] * 60


def test_outputs_exclude_student_names_and_marts_exclude_exact_patient_age(release):
    for name in release.locations():
        if name.startswith(("attendance/", "dashboard/")):
            assert not {"first_name", "last_name"} & set(release.read(name).columns)
    assert not any(
        "patient_age" in release.read(f"diagnosis/{mart}").columns
        for mart in DIAGNOSIS.marts
    )


def test_explorer_export_is_plain_json(release):
    def read_section(name):
        return [
            json.loads(line)
            for line in read_lines(release.locations()[f"explorer/{name}"], "*.json")
        ]

    assert sorted(count["v"] for count in read_section("counts")) == [
        [0, 0, 2, 0, 1],
        [0, 1, 0, 1, 1],
    ]
    assert [
        (code["position"], code["description"]) for code in read_section("codes")
    ] == [(0, "Pressure"), (1, "Flu")]
    assert [series["latest_release"] for series in read_section("surveillance")] == [
        "2026-01-16"
    ]
    alerts = [
        [week["above_baseline"] for week in series["weeks"]]
        for series in read_section("flu_series")
    ]
    assert alerts == [[False, True]] * 2
    assert read_section("about")[0]["exported_at"] and read_section("data_quality")


def test_weekly_report_has_one_readable_csv_per_week(release):
    lines = read_lines(
        release.locations()["weekly_report/exceptions"], "week_start=2026-01-05/*.csv"
    )
    rows = list(csv.DictReader(lines))
    assert list(rows[0]) == list(exports.EXCEPTION_COLUMNS)
    assert [(row["severity"], row["amount"]) for row in rows] == [
        ("High", "5.00"),
        ("Low", "2.00"),
    ]
    assert rows[0]["store"] == 'Ñoul, "Old" Town'
    assert release.read("weekly_report/report_weeks").collect() == [
        (date(2026, 1, 5), True)
    ]
    statuses = values(release.read("weekly_report/weekly_check_status"), "status")
    assert statuses == ["Action needed", *["Clean"] * 3, "Review"]


def test_sorted_partitions_merge_into_one_file_per_week_with_one_header(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    schema = "week_start DATE, " + ", ".join(
        f"{name} {dtype}" for name, dtype in exports.EXCEPTION_COLUMNS.items()
    )
    row_counts = {date(2026, 1, 5): 50, date(2026, 1, 12): 10}
    rows = [
        {"week_start": week, "amount": Decimal(-index), "detail": 'a\n"b"'}
        for week, row_count in row_counts.items()
        for index in range(row_count)
    ]
    exports.write_exception_files(
        make_df(spark, schema, rows).repartition(3), f"{tmp_path}/é csv"
    )
    files = sorted(tmp_path.glob("é csv/*/*"))
    assert [(file.name, file.read_text().count("exception_id")) for file in files] == [
        ("exceptions.csv", 1)
    ] * 2
    exported_df = exports.read_exception_files(spark, f"{tmp_path}/é csv")
    assert values(exported_df, "line_no + amount", "detail") == [(1, 'a\n"b"')] * 60

    exports.write_exception_files(make_df(spark, schema, []), f"{tmp_path}/none")
    assert exports.read_exception_files(spark, f"{tmp_path}/none").isEmpty()


def test_unsupported_filesystem_is_rejected_before_reading_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Folder, "uri", lambda folder: f"unheard-of://store{folder.location}"
    )
    failing_df = spark.range(1).selectExpr(
        "id AS week", "string(raise_error('read')) AS detail"
    )
    with pytest.raises(UnreachableStorageError, match="unheard-of"):
        write_single_csv_per_partition(
            failing_df, "week", [], f"{tmp_path}/out", "week.csv"
        )


def test_blocked_build_writes_tables_without_publishing(spark, tmp_path):
    def load_and_build(input_dir):
        assert (
            cli.main(
                [
                    "load",
                    "attendance",
                    "--input",
                    f"{input_dir}/attendance",
                    "--output",
                    f"{tmp_path}/dw",
                ]
            )
            == 0
        )
        return cli.main(
            [
                "build",
                "attendance",
                "--input",
                f"{tmp_path}/dw",
                "--output",
                f"{tmp_path}/out",
            ]
        )

    releases = ReleaseLog(spark, f"{tmp_path}/out")
    with pytest.raises(TableNotPublishedError):
        releases.read("attendance_daily_fact")
    assert load_and_build(write_extracts(tmp_path / "clean")) == cli.DONE
    assert (
        load_and_build(
            write_extracts(
                tmp_path / "spoilt", attendance_daily=CONFLICTING_ATTENDANCE_ROW
            )
        )
        == cli.BLOCKED
    )
    assert releases.read("attendance_daily_fact").count() == len(SCHOOL_DAYS)
    failed_checks_df = spark.read.parquet(
        f"{tmp_path}/out/runs/*/audit/check_results"
    ).filter("NOT passed")
    assert values(failed_checks_df, "rule", "target") == [
        ("unique", "attendance_daily_fact.attendance_key")
    ]


def test_failing_domain_blocks_all_domains_until_input_is_corrected(spark, tmp_path):
    def run_refresh(input_dir):
        return refresh(
            spark,
            input_dir,
            f"{tmp_path}/out",
            [ATTENDANCE, DIAGNOSIS],
            run_id="monday",
        )

    with pytest.raises(RefreshBlockedError, match="diagnosis") as exc_info:
        run_refresh(write_extracts(tmp_path / "in", encounters=INVALID_AGE_ROW))
    assert values(
        exc_info.value.run_record, "domain", "unreadable_values", "passed", "published"
    ) == [
        ("attendance", 0, True, False),
        ("diagnosis", 1, False, False),
    ]
    assert not ReleaseLog(spark, f"{tmp_path}/out").locations()
    assert not list(tmp_path.glob("out/runs/*/dashboard"))
    assert values(run_refresh(write_extracts(tmp_path / "in")), "published") == [
        True,
        True,
    ]


def test_interrupted_refresh_resumes_without_rebuilding_completed_domains(
    spark, tmp_path
):
    def interrupt(_):
        raise InterruptedError

    input_dir = write_extracts(tmp_path / "in")
    releases = ReleaseLog(spark, f"{tmp_path}/out")
    interrupted_domain = replace(
        DIAGNOSIS, checks=[replace(DIAGNOSIS.checks[0], evidence=interrupt)]
    )
    with pytest.raises(InterruptedError):
        refresh(
            spark,
            input_dir,
            releases.root,
            [ATTENDANCE, interrupted_domain],
            run_id="monday",
        )
    assert not releases.locations()

    refresh(spark, input_dir, releases.root, [ATTENDANCE, DIAGNOSIS], run_id="monday")
    assert len(list(tmp_path.glob("out/builds/monday/*/attendance/runs/*"))) == 1
    # A later refresh of one domain leaves the other's tables in the release.
    refresh(spark, input_dir, releases.root, [DIAGNOSIS])
    assert releases.read("attendance/attendance_daily_fact").count() == len(SCHOOL_DAYS)
    assert releases.read("diagnosis/encounter_fact").count() == 2


def test_build_applies_settings_file(spark, tmp_path):
    (tmp_path / "rules.toml").write_text(
        '[diagnosis]\nregion = "zk"\nwindow = { first = 2020-01-01 }\n'
    )
    input_dir = write_extracts(
        tmp_path / "in", encounters="V3,F1,2020-07-07,30,F,Booked,I10,CHART,"
    )
    options = [
        "--input",
        input_dir,
        "--output",
        f"{tmp_path}/out",
        "--settings",
        f"{tmp_path}/rules.toml",
    ]
    assert cli.main(["build", "diagnosis", *options]) == cli.DONE
    row_counts = dict(
        values(
            ReleaseLog(spark, f"{tmp_path}/out").read("control_totals"),
            "table_name",
            "row_count",
        )
    )
    assert (row_counts["encounter_fact"], row_counts["surveillance_series"]) == (3, 0)


def test_stale_publish_cannot_overwrite_concurrent_release(spark, tmp_path):
    releases = ReleaseLog(spark, str(tmp_path))
    base_release = releases.current()
    releases.publish({"table": f"{tmp_path}/quick"}, succeeding=base_release)
    with pytest.raises(FileExistsError):
        releases.publish({"table": f"{tmp_path}/slow"}, succeeding=base_release)
    assert releases.locations() == {"table": f"{tmp_path}/quick"}
