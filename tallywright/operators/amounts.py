"""Range search for amounts that match within a tolerance, without enumerating the matching pairs."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up

# Bin (tile) width as a multiple of the tolerance. Wider bins replicate fewer candidates across bin boundaries.
_TOLERANCES_PER_TILE = 50


def search_amounts(
    probes: DataFrame, candidates: DataFrame, tolerance: Decimal
) -> DataFrame:
    """For each probe row, summarize the candidates in the same pool whose amount is within ``tolerance``.

    Both inputs have ``pool`` and ``cents``; candidates also have ``offer``, any orderable value. These columns
    are added to each probe row, and are null if no candidate matches:

    * ``matches``: the number of matching candidates;
    * ``first``: the smallest matching ``offer``;
    * ``below`` and ``above``: the nearest match at or below, and at or above, the amount, each a struct of
      ``cents`` and the smallest ``offer`` at that amount.

    Both sides are binned by amount and aggregated to one row per pool, bin and amount, and a range window is
    evaluated within each bin. Cost scales with the number of rows, not the number of matching pairs.
    """
    tolerance_cents = int(tolerance * 100)
    bin_width = _TOLERANCES_PER_TILE * max(tolerance_cents, 1)
    bins = f"explode(sequence((cents - {tolerance_cents}) DIV {bin_width}, (cents + {tolerance_cents}) DIV {bin_width}))"
    binned = stack(
        [
            project(candidates, "pool", "cents", "offer", _tile=bins),
            project(
                probes.filter("cents IS NOT NULL"),
                "pool",
                "cents",
                _tile=f"cents DIV {bin_width}",
            ),
        ]
    )
    amounts = summarize(
        binned,
        ["pool", "_tile", "cents"],
        offer="min(offer)",
        _offers="count(offer)",
        _probed="bool_or(offer IS NULL)",
    )

    def build_range_window(preceding: int, following: int) -> str:
        frame = f"RANGE BETWEEN {preceding} PRECEDING AND {following} FOLLOWING"
        return f"OVER (PARTITION BY pool, _tile ORDER BY cents {frame})"

    candidate_expr = "if(_offers > 0, struct(cents, offer), NULL)"
    windowed = extend(
        amounts,
        matches=f"sum(_offers) {build_range_window(tolerance_cents, tolerance_cents)}",
        first=f"min(offer) {build_range_window(tolerance_cents, tolerance_cents)}",
        below=f"max({candidate_expr}) {build_range_window(tolerance_cents, 0)}",
        above=f"min({candidate_expr}) {build_range_window(0, tolerance_cents)}",
    )
    matched = windowed.filter("_probed AND matches > 0").drop(
        "_tile", "offer", "_offers", "_probed"
    )
    return look_up(probes, matched, ["pool", "cents"])
