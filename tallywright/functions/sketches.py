"""Mergeable approximate distinct counts using HyperLogLog sketches."""

# 2**14 registers take 16 KB and have a standard error of about 0.8%. Small counts are nearly exact.
_HLL_LG_CONFIG_K = 14


def distinct_sketch(value: str) -> str:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    return f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_HLL_LG_CONFIG_K})"


def distinct_estimate(value: str) -> str:
    """Aggregate the non-null values into an approximate distinct count."""
    return f"hll_sketch_estimate({distinct_sketch(value)})"


def merged_estimate(sketch: str) -> str:
    """Aggregate sketches into an approximate distinct count of their union."""
    return f"hll_sketch_estimate(hll_union_agg({sketch}))"
