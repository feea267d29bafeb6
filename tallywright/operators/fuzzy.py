"""An exact edit-distance join that uses signatures as blocking keys to limit comparisons."""

from pyspark.sql import DataFrame

from tallywright.operators.frames import extend, project, stack
from tallywright.operators.joins import look_up

# Deletion variants are highly selective signatures, but their number grows quickly with string length.
_MAX_LENGTH_FOR_DELETIONS = 32


def find_similar_texts(
    texts: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return every ``text`` and ``candidate`` pair within ``max_distance`` edits, with its ``distance``.

    Blocking produces no false negatives. Short strings use symmetric deletion: a matching pair becomes equal
    after at most ``max_distance`` deletions from each. Long candidates are split into ``max_distance + 1``
    segments, so at least one appears unchanged in the text, shifted by at most ``max_distance`` characters.
    """
    max_short_length = _MAX_LENGTH_FOR_DELETIONS
    max_edits = max_distance
    index = stack(
        [
            _explode_deletion_variants(
                candidates.filter(f"length(candidate) <= {max_short_length}"),
                "candidate",
                max_edits,
            ),
            _explode_segments(
                candidates.filter(f"length(candidate) > {max_short_length}"),
                "candidate",
                max_edits,
                slack=0,
            ),
        ]
    )
    probes = stack(
        [
            _explode_deletion_variants(
                texts.filter(f"length(text) <= {max_short_length + max_edits}"),
                "text",
                max_edits,
            ),
            _explode_segments(
                texts.filter(f"length(text) > {max_short_length - max_edits}"),
                "text",
                max_edits,
                slack=max_edits,
            ),
        ]
    )
    candidate_pairs = look_up(probes, index, ["signature"], "inner")
    distances = project(
        candidate_pairs,
        "text",
        "candidate",
        distance=f"levenshtein(text, candidate, {max_edits})",
    )
    return distances.filter("distance >= 0").distinct()


def _explode_deletion_variants(df: DataFrame, column: str, max_edits: int) -> DataFrame:
    variants = f"array({column})"
    for _ in range(max_edits):
        # Deleting at the position just past the end is a no-op, which keeps the variants with fewer deletions.
        single_deletions = (
            "transform(sequence(1, length(whole) + 1), at -> overlay(whole, '', at, 1))"
        )
        variants = f"array_distinct(flatten(transform({variants}, whole -> {single_deletions})))"
    return project(df, column, signature=f"explode({variants})")


def _explode_segments(
    df: DataFrame, column: str, max_edits: int, slack: int
) -> DataFrame:
    """Explode each string into segment signatures, for every candidate length and shift within ``slack``."""
    segments = extend(
        df,
        _length=f"explode(sequence(length({column}) - {slack}, length({column}) + {slack}))",
    )
    segments = extend(
        segments,
        _piece=f"explode(sequence(0, {max_edits}))",
        _width=f"CAST(_length DIV {max_edits + 1} AS INT)",
    )
    segments = extend(segments, _shift=f"explode(sequence(-{slack}, {slack}))")
    segment_expr = (
        f"substring({column}, greatest(_piece * _width + _shift, 0) + 1, _width)"
    )
    return project(
        segments, column, signature=f"concat_ws(':', _length, _piece, {segment_expr})"
    )
