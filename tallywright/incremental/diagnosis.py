"""Update monthly diagnosis counts with late-arriving visits, without a full rebuild."""

from pyspark.sql import DataFrame

from tallywright.diagnosis.marts import (
    COUNT_GRAIN,
    build_monthly_counts,
    build_visit_fact,
)
from tallywright.diagnosis.staging import VISIT_KEY
from tallywright.diagnosis.tables import DiagnosisTables
from tallywright.incremental.merged import MergedTable, MergeRule, partition_by_month
from tallywright.operators.frames import extend, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.statuses import IS_VALID
from tallywright.sources.scratch import briefly_stored

# Track processed visits by a hash of their key, which is compact and keeps ages and ids out of the table directory.
_VISIT_HASH_EXPR = f"unhex(sha2(to_json(array({', '.join(VISIT_KEY)})), 256))"


def merge_visits(
    table: MergedTable, delivery_id: int, raw_df: DataFrame, ref_tables: DiagnosisTables
) -> None:
    """Deduplicate a delivery's visits against earlier deliveries and add the new ones to the stored counts.

    In addition to ``encounters``, each row has ``first_load_encounters``, the count after the initial
    load, and ``last_delivery``, the highest delivery id that changed the count.
    """
    if table.has(delivery_id):
        return
    is_first = table.last_delivery() is None
    visits = extend(
        raw_df.selectExpr(*VISIT_KEY).distinct(),
        digest=_VISIT_HASH_EXPR,
        encounter_type="CAST(NULL AS STRING)",
    )
    if not is_first:
        # Semi-join the history to the delivery first, so a small delivery avoids shuffling the large history.
        duplicates = table.log("received").join(
            raw_df.selectExpr(f"{_VISIT_HASH_EXPR} AS digest").distinct(),
            "digest",
            "semi",
        )
        visits = look_up(visits, duplicates, ["digest"], "anti")

    def count_new_visits(labelled_df: DataFrame) -> DataFrame:
        return extend(
            build_monthly_counts(build_visit_fact(labelled_df, ref_tables.codes)),
            first_load_encounters="encounters" if is_first else "0L",
            last_delivery=str(delivery_id),
        )

    def sum_counts(counts_df: DataFrame) -> DataFrame:
        return summarize(
            counts_df,
            COUNT_GRAIN,
            encounters="sum(encounters)",
            first_load_encounters="sum(first_load_encounters)",
            last_delivery="max(last_delivery)",
        )

    logs = {"received": lambda df: df.selectExpr("digest")}
    with briefly_stored(
        table.spark, ref_tables.label(visits).filter(IS_VALID)
    ) as valid_df:
        table.merge(
            delivery_id,
            valid_df,
            MergeRule(
                count_new_visits, sum_counts, partition_by_month("month_start"), logs
            ),
        )
