"""Reclassify misposted revenue and validate the corrections by rerunning the reconciliation."""

from pyspark.sql import DataFrame

from tallywright.functions.literals import literal
from tallywright.operators.frames import extend, project, stack
from tallywright.operators.joins import look_up
from tallywright.retail import corrections, ledger
from tallywright.retail.tables import Retail
from tallywright.sources.releases import ReleaseLog
from tallywright.sources.scratch import materialize, write_and_read_back

REQUIRED_SOURCES = (
    "retail_pos_lines",
    "cafe_shift_sales",
    "auto_work_order_lines",
    "gl_journal",
    "store_xref",
    "account",
)


def reclassify(tables: Retail, output_dir: str) -> DataFrame:
    """Publish the ledger corrections, replacing any earlier ones, and return ``entries``.

    * ``gl_journal``: only the correcting lines, ready for import. The input is not modified.
    * ``recon_sales_vs_ledger``: sales reconciled against the ledger plus those lines, as read back from storage.
    * ``entries``: each line with its side's difference before and after correction, and a ``cleared`` flag.
    * ``unexplained_differences``: differences with no offsetting match, for an accountant to review.
    """
    tables.raw.require(REQUIRED_SOURCES)
    release_log = ReleaseLog(tables.spark, output_dir)
    tolerance = tables.policy.tolerance
    run_dir = release_log.new_run()
    table_names = (
        "gl_journal",
        "recon_sales_vs_ledger",
        "entries",
        "unexplained_differences",
    )
    output_paths = {name: f"{run_dir}/{name}" for name in table_names}

    differences_df = tables.keeping(
        "daily_revenue", "ledger_differences"
    ).ledger_differences
    pairs_df = materialize(ledger.pair_differences(differences_df, tolerance), "pairs")
    unmatched_df = differences_df.filter(f"abs(difference) > {literal(tolerance)}")
    paired_keys_df = pairs_df.filter("explanation <> 'unexplained'").select(
        *ledger.LEDGER_KEYS
    )
    write_and_read_back(
        look_up(unmatched_df, paired_keys_df, ledger.LEDGER_KEYS, "anti"),
        output_paths["unexplained_differences"],
    )

    corrections_df = materialize(
        corrections.build_correcting_lines(pairs_df, tables.store_xref, tables.account),
        "corrections",
    )
    journal_df = write_and_read_back(
        corrections.format_journal_rows(corrections_df), output_paths["gl_journal"]
    )
    corrected_tables = Retail(
        tables.raw.replacing(gl_journal=stack([tables.raw["gl_journal"], journal_df])),
        tables.policy,
    )
    corrected_tables.using({"daily_revenue": tables.daily_revenue}).storing(
        output_paths
    )
    residuals_df = project(
        corrected_tables.recon_sales_vs_ledger,
        *ledger.LEDGER_KEYS,
        difference_after="difference",
    )
    validated_df = extend(
        look_up(corrections_df, residuals_df, ledger.LEDGER_KEYS),
        cleared=f"abs(difference_after) <= {literal(tolerance)}",
    )
    entries_df = write_and_read_back(
        validated_df.drop("account_name"), output_paths["entries"]
    )
    release_log.publish(output_paths)
    return entries_df
