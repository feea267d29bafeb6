"""Data quality status counts for an extract's accepted and rejected rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import rounded_ratio
from tallywright.functions.labels import decode
from tallywright.operators.frames import extend, project, summarize

VALID = "valid"
DUPLICATE = "duplicate"
IS_VALID = f"dq_status = '{VALID}'"

_DUPLICATES_PER_CHUNK = 10_000


def profile_statuses(
    labelled_df: DataFrame, descriptions: Mapping[str, str], **flags: str
) -> DataFrame:
    """Return the row count and percentage per ``dq_status``, plus a count for each condition in ``flags``.

    Each input row represents ``copies`` raw rows: one counts toward its own status and the rest as duplicates.
    """
    status_weights = (
        f"stack(2, dq_status, 1L, '{DUPLICATE}', copies - 1L) AS (dq_status, _rows)"
    )
    counts_df = summarize(
        project(labelled_df, status_weights, **flags).filter("_rows > 0"),
        ["dq_status"],
        row_count="sum(_rows)",
        **{name: f"sum(if({name}, _rows, 0))" for name in flags},
    )
    return project(
        counts_df,
        "dq_status",
        f"{decode('dq_status', descriptions)} AS description",
        "row_count",
        *flags,
        pct_of_rows=rounded_ratio("100 * row_count", "sum(row_count) OVER ()", 6, 3),
    )


def expand_duplicates(deduplicated_df: DataFrame) -> DataFrame:
    """Expand each deduplicated row into ``copies`` rows: one keeps its ``dq_status``, the rest are marked duplicate.

    Rows are exploded in chunks to bound the array size for heavily duplicated rows.
    """
    chunks_df = extend(
        deduplicated_df,
        _run=f"explode(sequence(0, copies - 1, {_DUPLICATES_PER_CHUNK}))",
    )
    exploded_df = extend(
        chunks_df,
        _copy=f"explode(sequence(_run, least(_run + {_DUPLICATES_PER_CHUNK}, copies) - 1))",
    )
    status_expr = f"if(_copy = 0, dq_status, '{DUPLICATE}')"
    return project(
        exploded_df, "* EXCEPT (copies, dq_status, _run, _copy)", dq_status=status_expr
    )
