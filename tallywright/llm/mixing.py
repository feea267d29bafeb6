"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only built-in expressions.

A source whose target is 2.4 times its size contributes two full copies of every document. The remaining 0.4 is sampled
without replacement, with a per-document inclusion probability ``p``. Documents are ranked by ``odds(u) / odds(p)`` for
a uniform ``u``, and the lowest ranks are selected. Like the target, the sample size is fixed and measured in words.

Sources are never fully sorted. Ranks are aggregated into about sqrt(n) bins, and only the bin containing the sample
cutoff is sorted. The result is a plan with one row per source, which can be applied to each document independently,
without moving it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tallywright.llm.training import uniform
from tallywright.operators.frames import ascending, extend, project, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.ranking import add_row_numbers
from tallywright.sources.scratch import materialize

WORD_COUNT_EXPR = r"bigint(coalesce(regexp_count(text, '[^\\x20\\x09-\\x0D]+'), 0))"

# Prefer full documents, which make better use of the budget than fragments. A 200-word document scores 0.5.
LENGTH_PREFERENCE_EXPR = "size / (size + 200D)"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``budget`` is the mix size as a fraction of the corpus; ``max_copies`` caps copies per document.

    ``preference`` is a SQL expression in [0, 1] over ``size`` and the document's columns, such as a quality score.
    It adjusts inclusion probabilities within a source without changing the source's total. Null is treated as 0.
    """

    budget: float = 1.0
    max_copies: int = 3
    preference: str = LENGTH_PREFERENCE_EXPR
    seed: int = 0


def compute_document_stats(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Materialize the columns needed for planning: ``doc_id``, ``source``, ``size``, ``preference`` and ``draw``."""
    return materialize(
        _with_document_stats(documents, config).drop("document"), "sizes"
    )


def assign_cyclic_weights(
    stats_df: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources_df = add_row_numbers(
        stats_df.select("source").distinct(), "turn", ascending("source")
    )
    weights_sql = ", ".join(f"{float(weight)}D" for weight in weight_cycle)
    return project(
        sources_df,
        "source",
        weight=f"array({weights_sql})[int((turn - 1) % {len(weight_cycle)})]",
    )


def plan_mix(
    stats_df: DataFrame, weights_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Materialize a plan with one row per source, holding its target word count and sample cutoff.

    The budget is split according to ``weights_df`` (``source``, ``weight``). Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed by weight. A null source is treated like any other. A source
    without a positive weight gets a target of 0, and a source with multiple weights uses the largest.
    """
    sources_df = summarize(
        stats_df,
        ["source"],
        source_size="sum(size)",
        bins="ceil(sqrt(count(*)))",
        # Sum as decimals so the result does not depend on row order.
        mean_preference="double(sum(size * cast(preference AS decimal(10, 9)))) / greatest(sum(size), 1)",
    )
    positive_weights_df = summarize(
        weights_df.filter("weight > 0"), ["source"], weight="double(max(weight))"
    )
    sources_df = materialize(
        look_up(sources_df, positive_weights_df, ["source"], match_nulls=True).fillna(
            {"weight": 0}
        ),
        "sources",
    )
    targets_df = extend(
        sources_df,
        target=f"least(double({config.max_copies} * source_size), weight * {_solve_words_per_weight(sources_df, config)!r}D)",
        whole_copies="floor(target / greatest(source_size, 1))",
        sample_size="target - whole_copies * source_size",
        share="sample_size / greatest(source_size, 1)",
    )
    ranked_df = _rank_for_sampling(stats_df, targets_df).filter("place IS NOT NULL")
    return materialize(
        look_up(
            targets_df, _find_sample_cutoffs(ranked_df), ["source"], match_nulls=True
        ),
        "mix-plan",
    )


def allocate_copies(stats_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``copies`` and ``taken`` (word count across all copies) to each stats row.

    Each source is within half a document of its target. Null and empty texts have size 0 and get no copies. Rows with
    the same id and text tie in rank and are sampled together, as one document of their combined size. A null id is
    treated like any other. Results depend only on the rows and the seed, and empty input gives empty output.
    """
    copies_expr = "if(size > 0, whole_copies + if(place < cut_place OR place = closing_place, 1, 0), 0)"
    output_columns = [*stats_df.columns, "source_size", "target"]
    return project(
        _rank_for_sampling(stats_df, plan_df),
        *output_columns,
        copies=copies_expr,
        taken="copies * size",
    )


def sample_mix(
    documents: DataFrame, plan_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Emit each document as many times as :func:`allocate_copies` assigns, keeping all columns regardless of name."""
    allocated_df = allocate_copies(_with_document_stats(documents, config), plan_df)
    return allocated_df.selectExpr(
        "document", "explode(array_repeat(true, int(copies)))"
    ).select("document.*")


def _with_document_stats(documents: DataFrame, config: MixConfig) -> DataFrame:
    sized_df = documents.withColumns(
        {"document": struct("*"), "size": expr(WORD_COUNT_EXPR)}
    )
    return project(
        sized_df,
        "document",
        "doc_id",
        "size",
        source="string(source)",
        preference=f"least(greatest(double({config.preference}), 0D), 1D)",
        draw=f"xxhash64({config.seed}L, doc_id, text)",
    )


def _solve_words_per_weight(sources_df: DataFrame, config: MixConfig) -> float:
    """Solve for words per unit of weight by water-filling. Every iteration but the last caps at least one source."""
    cap_expr = f"{config.max_copies} * source_size"
    level = 0.0
    for _ in range(sources_df.count()):
        is_capped = f"weight > 0 AND {cap_expr} <= weight * {level!r}D"
        remaining_budget = (
            f"{config.budget}D * sum(source_size) - sum(if({is_capped}, {cap_expr}, 0))"
        )
        (next_level,) = sources_df.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()
        if (
            next_level is None
            or next_level < level
            or math.isclose(next_level, level, rel_tol=1e-14)
        ):
            break
        level = next_level
    return level


def _rank_for_sampling(stats_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add ``place``, each document's sampling sort key within its source, or null if it cannot be sampled."""

    def odds(probability: str) -> str:
        return f"try_divide({probability}, 1 - {probability})"

    # The size-weighted preference adjustments sum to zero, so a source's expected word count equals its sample size.
    inclusion_probability = (
        "(share + share * (1 - share) * (preference - mean_preference))"
    )
    rank = f"try_divide({odds(uniform('draw'))}, {odds(inclusion_probability)})"
    sort_key = f"if(size > 0 AND share > 0, named_struct('rank', coalesce({rank}, 0D), 'draw', draw), NULL)"
    return extend(
        look_up(stats_df, targets_df, ["source"], "inner", match_nulls=True),
        place=sort_key,
    )


def _find_sample_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Find each source's ``cut_place`` (first sort key that does not fit) and ``closing_place`` (best gap filler)."""
    # Factoring out the source's average odds spreads the ranks uniformly over [0, 1] and preserves their order.
    binned_df = extend(
        ranked_df,
        bin="floor(bins * (1 - try_divide(1 - share, 1 - share + place.rank * share)))",
    )
    group_keys = ["source", "sample_size", "bin"]
    bins_df = summarize(binned_df, group_keys, words="sum(size)")
    bins_df = extend(
        bins_df, before="sum(words) OVER (PARTITION BY source ORDER BY bin) - words"
    )
    cutoff_bins_df = bins_df.filter(
        "before <= sample_size AND sample_size < before + words"
    ).select("source", "bin", "before")

    cutoff_bin_rows_df = look_up(
        binned_df, cutoff_bins_df, ["source", "bin"], "inner", match_nulls=True
    )
    positions_df = summarize(
        cutoff_bin_rows_df, [*group_keys, "before", "place"], words="sum(size)"
    )
    positions_df = extend(
        positions_df,
        gap="sample_size - before - sum(words) OVER (PARTITION BY source ORDER BY place) + words",
    )
    cutoffs_df = materialize(
        project(
            positions_df.filter("0 <= gap AND gap < words"),
            "source",
            "gap",
            cut_place="place",
        ),
        "cuts",
    )

    unsampled_df = look_up(
        ranked_df,
        cutoffs_df,
        ["source"],
        "inner",
        where="place >= cut_place",
        match_nulls=True,
    )
    candidates_df = summarize(
        unsampled_df.filter("size < 2 * gap"),
        ["source", "gap", "place"],
        words="sum(size)",
    )
    candidates_df = candidates_df.filter("words < 2 * gap")
    best_fit_df = summarize(
        candidates_df,
        ["source"],
        closing_place="min(struct(abs(words - gap), place)).place",
    )
    return look_up(cutoffs_df.drop("gap"), best_fit_df, ["source"], match_nulls=True)
