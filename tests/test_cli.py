"""Tests for CLI commands not covered by the publishing and streaming tests."""

import pytest

from tallywright import cli
from tallywright.catalog import QUERIES
from tallywright.incremental.merged import MergedTable
from tallywright.sources.releases import ReleaseLog
from tests.builders import SCHOOL_DAYS
from tests.clean_delivery import write_extracts


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == cli.DONE
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == QUERIES.keys()


def test_query_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "store_dimension",
                "--input",
                sample_dir,
                "--output",
                f"{tmp_path}/stores",
            ]
        )
        == cli.DONE
    )
    assert "store_id" in spark.read.parquet(f"{tmp_path}/stores").columns


@pytest.mark.parametrize(
    "command",
    [["query", "store_dimension"], ["load", "retail"], ["load-lists"], ["refresh"]],
)
def test_missing_input_returns_bad_input_exit_code(spark, tmp_path, command):
    assert (
        cli.main(
            [*command, "--input", f"{tmp_path}/nowhere", "--output", f"{tmp_path}/out"]
        )
        == cli.BAD_INPUT
    )


@pytest.mark.parametrize(
    ("job", "rows"), [("attendance", len(SCHOOL_DAYS)), ("card-exceptions", 1)]
)
def test_merges_delivery_from_loaded_warehouse(spark, tmp_path, job, rows):
    input_dir = write_extracts(
        tmp_path / "in",
        bank_transactions="2026-01-09,ZELVOPAY MID 551 BATCH 0108,9.00,CREDIT",
    )
    domain = cli.MERGE_DOMAINS[job]
    warehouse_dir = f"{tmp_path}/warehouse"
    assert (
        cli.main(
            [
                "load-lists",
                "--input",
                f"{input_dir}/reference",
                "--output",
                warehouse_dir,
            ]
        )
        == cli.DONE
    )
    assert (
        cli.main(
            [
                "load",
                domain,
                "--input",
                f"{input_dir}/{domain}",
                "--output",
                warehouse_dir,
            ]
        )
        == cli.DONE
    )
    assert (
        cli.main(
            [
                "merge",
                job,
                "--input",
                warehouse_dir,
                "--output",
                f"{tmp_path}/out",
                "--delivery",
                "1",
            ]
        )
        == cli.DONE
    )
    assert MergedTable(spark, f"{tmp_path}/out").read().count() == rows


def test_surveillance_responses_are_published(spark, tmp_path):
    responses_dir = f"{write_extracts(tmp_path / 'in')}/surveillance"
    assert (
        cli.main(
            ["surveillance", "--input", responses_dir, "--output", f"{tmp_path}/out"]
        )
        == cli.DONE
    )
    assert ReleaseLog(spark, f"{tmp_path}/out").read("surveillance_weeks").count() == 1


def test_superseded_lists_only_tables_unreferenced_by_recent_releases(
    spark, tmp_path, capsys
):
    for version in (1, 2, 3):
        ReleaseLog(spark, str(tmp_path)).publish(
            {"steady": f"{tmp_path}/1/a", "changing": f"{tmp_path}/{version}/b"}
        )
    assert cli.main(["superseded", str(tmp_path), "--keep", "2"]) == cli.DONE
    assert capsys.readouterr().out.split() == [f"{tmp_path}/1/b"]
