"""Reconcile sales against ledger revenue and detect postings to the wrong day, store or department.

Two differences offset each other if they sum to zero within the tolerance and differ in exactly one key.
A misposting produces such a pair: a shortfall under the correct key and an excess under the posted key.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from tallywright.functions.arithmetic import (
    as_total,
    cents,
    from_cents,
    total,
    total_or_zero,
)
from tallywright.functions.dates import week_start_monday
from tallywright.functions.labels import all_not_null, decode
from tallywright.functions.literals import array, literal, named_struct
from tallywright.functions.text import composite_key
from tallywright.operators.amounts import search_amounts
from tallywright.operators.components import connected_components
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.matching import BLOCK_ROWS, pair_greedily

LEDGER_KEYS = ("store_id", "business_date", "department")

# Offset types in priority order, from the most to the least likely explanation.
OFFSET_TYPES = ("timing", "wrong_store", "wrong_department")
STATUSES = ("matched", *OFFSET_TYPES, "unexplained")

# Row key whose field order is the tie-break order between counterparts.
_ROW_KEY_STRUCT = "struct(business_date, store_id, department)"


def _offset_match_key(offset_type: str, date_expr: str = "business_date") -> str:
    """Build the key that two rows must share to match under the given offset type."""
    return named_struct(
        kind=str(OFFSET_TYPES.index(offset_type)),
        store_id="''" if offset_type == "wrong_store" else "store_id",
        day=date_expr,
        department="''" if offset_type == "wrong_department" else "department",
    )


def compute_differences(sales: DataFrame, journal: DataFrame) -> DataFrame:
    """Compute ledger revenue minus sales per store, day and department. Groups with a null key are never netted."""
    combined = stack(
        [
            project(sales, *LEDGER_KEYS, sold="net_sales", from_ledger="false"),
            project(
                journal.filter("is_revenue"),
                "store_id",
                "department",
                business_date="posting_date",
                booked="net_credit",
                from_ledger="true",
            ),
        ]
    )
    daily_totals = summarize(
        combined,
        [*LEDGER_KEYS, f"from_ledger AND NOT {all_not_null(LEDGER_KEYS)} AS apart"],
        pos_sales=total_or_zero("sold"),
        gl_sales=total_or_zero("booked"),
    )
    return project(
        daily_totals,
        "store_id",
        "business_date",
        f"{week_start_monday('business_date')} AS week_start",
        "department",
        "pos_sales",
        "gl_sales",
        difference=as_total("gl_sales - pos_sales"),
    )


def _can_offset_expr(tolerance: Decimal) -> str:
    return f"(abs(difference) > {literal(tolerance)} AND {all_not_null(LEDGER_KEYS)})"


def _find_offset_candidates(
    unmatched: DataFrame, candidate_id_expr: str, tolerance: Decimal
) -> DataFrame:
    """Explode each row into one row per possible counterpart key and search that key for offsetting amounts."""
    candidate_keys = [_offset_match_key(offset_type) for offset_type in OFFSET_TYPES]
    probe_keys = [
        _offset_match_key("timing", "business_date - 1"),
        _offset_match_key("timing", "business_date + 1"),
        *candidate_keys[1:],
    ]
    candidates = project(
        unmatched,
        pool=f"explode({array(candidate_keys)})",
        cents=cents("difference"),
        offer=candidate_id_expr,
    )
    probes = extend(
        unmatched, pool=f"explode({array(probe_keys)})", cents=cents("-difference")
    )
    return search_amounts(probes, candidates, tolerance)


def explain_differences(differences: DataFrame, tolerance: Decimal) -> DataFrame:
    """Add the match status and most likely counterpart of each difference. Multiple rows may share a counterpart.

    Only the shortfall side of an offsetting pair is flagged as an exception, so each error is reported once.
    """
    best_matches = summarize(
        _find_offset_candidates(
            differences.filter(_can_offset_expr(tolerance)), _ROW_KEY_STRUCT, tolerance
        ),
        differences.columns,
        best="min(if(first IS NULL, NULL, struct(pool.kind, first)))",
    )
    explanation_expr = (
        f"coalesce({decode('best.kind', dict(enumerate(OFFSET_TYPES)))}, 'unexplained')"
    )
    return project(
        stack([best_matches, differences.filter(f"NOT {_can_offset_expr(tolerance)}")]),
        *differences.columns,
        match_status=f"if(abs(difference) <= {literal(tolerance)}, 'matched', {explanation_expr})",
        is_exception="match_status = 'unexplained' OR (best IS NOT NULL AND difference < 0)",
        counterpart_date="best.first.business_date",
        counterpart_store="best.first.store_id",
        counterpart_department="best.first.department",
    )


def pair_differences(
    differences: DataFrame, tolerance: Decimal, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Greedily pair unmatched differences one to one, by offset type priority and then by smallest residual."""
    unmatched = project(
        differences.filter(_can_offset_expr(tolerance)),
        *LEDGER_KEYS,
        "difference",
        item=_ROW_KEY_STRUCT,
    )
    pair_dfs: list[DataFrame] = []
    for offset_type in OFFSET_TYPES:
        unpaired = (
            look_up(unmatched, stack(pair_dfs), ["item"], "anti")
            if pair_dfs
            else unmatched
        )
        if offset_type == "timing":
            match_key = "struct(store_id, department)"
            slot_expr = "unix_date(business_date)"
            slot_offsets = (-1, 1)
        else:
            match_key = _offset_match_key(offset_type)
            slot_expr = "0"
            slot_offsets = (0,)
        candidates = project(
            unpaired, "item", pool=match_key, slot=slot_expr, cents=cents("difference")
        )
        pair_dfs.append(
            extend(
                pair_greedily(candidates, tolerance, slot_offsets, block_rows),
                kind=literal(offset_type),
            )
        )
    return project(
        look_up(unmatched, stack(pair_dfs), ["item"]),
        *LEDGER_KEYS,
        "difference",
        explanation="coalesce(kind, 'unexplained')",
        partner_store="partner.store_id",
        partner_date="partner.business_date",
        partner_department="partner.department",
        residual=from_cents("residual_cents"),
    )


def cluster_differences(differences: DataFrame, tolerance: Decimal) -> DataFrame:
    """Cluster unmatched differences into the connected components of the graph of offsetting rows.

    Each row has edges only to its nearest counterparts above and below the target amount. Any two offsetting
    rows are still connected by a path of these edges, so the clusters are the same as with all pairs.
    """
    unmatched = project(
        differences.filter(_can_offset_expr(tolerance)),
        *LEDGER_KEYS,
        "difference",
        node=composite_key(*LEDGER_KEYS),
    )
    candidates = _find_offset_candidates(unmatched, "node", tolerance)
    edges = project(
        candidates,
        "node",
        neighbor="explode(array_compact(array(below.offer, above.offer)))",
    )
    members = project(
        look_up(unmatched, connected_components(edges), ["node"]),
        *LEDGER_KEYS,
        "difference",
        cluster_id="coalesce(component, node)",
    )
    cluster_stats = summarize(
        members,
        ["cluster_id"],
        cluster_size="count(*)",
        cluster_stores="count(DISTINCT store_id)",
        cluster_net=total("difference"),
    )
    return look_up(members, cluster_stats, ["cluster_id"])
