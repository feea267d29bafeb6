"""Test the distributed operators against brute-force implementations on small edge-case inputs."""

import random
from datetime import date
from decimal import Decimal
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywright.operators import matching
from tallywright.operators.amounts import search_amounts
from tallywright.operators.components import connected_components
from tallywright.operators.duplicates import (
    deduplicate_with_counts,
    build_first_value_expr,
    flag_duplicates,
)
from tallywright.operators.frames import ascending, descending, summarize_with_subtotals
from tallywright.operators.fuzzy import find_similar_texts
from tallywright.operators.joins import look_up, full_outer_join
from tallywright.operators.matching import find_greedy_partners, pair_greedily
from tallywright.operators.ranking import add_row_numbers
from tallywright.operators.series import (
    count_within_days,
    join_as_of,
    build_validity_periods,
)
from tests.builders import make_df, values


def test_null_join_keys_match_only_with_match_nulls(spark):
    df = make_df(spark, "k INT", [(1,), (2,), (None,)])
    lookup_df = make_df(spark, "k INT, v STRING", [(1, "one"), (None, "none")])
    assert values(look_up(df, lookup_df, ["k"]), "k", "v") == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert values(look_up(df, lookup_df, ["k"], "anti"), "k") == [None, 2]
    assert values(look_up(df, lookup_df, ["k"], match_nulls=True), "v") == [
        None,
        "none",
        "one",
    ]


def test_full_outer_join_matches_builtin_join(spark):
    due_df = make_df(spark, "k INT, due INT", [(1, 10), (2, 20), (None, 30)])
    paid_df = make_df(
        spark, "k INT, paid INT", [(1, 4), (1, 6), (3, 7), (None, 8), (None, 8)]
    )
    columns = ("k", "due", "paid")
    assert values(full_outer_join(due_df, paid_df, ["k"]), *columns) == values(
        due_df.join(paid_df, "k", "full"), *columns
    )


def test_subtotals_keep_null_as_separate_group(spark):
    df = make_df(spark, "k STRING, n INT", [("a", 1), (None, 2)])
    totals_df = summarize_with_subtotals(df, ["k"], {"k": "ALL"}, n="sum(n)")
    assert values(totals_df, "k", "n") == [(None, 2), ("ALL", 3), ("a", 1)]


def test_deduplication_keeps_one_row_per_key_across_partitions(spark):
    rows = [("a", 2)] * 9 + [
        ("a", None),
        ("a", 1),
        ("a", 1),
        (None, None),
        (None, None),
        ("b", 5),
    ]
    df = make_df(spark, "k STRING, sent INT", rows).repartition(5)
    flagged_df = flag_duplicates(df, ["k"], ["sent"])
    assert values(flagged_df, "k", "sent") == values(df, "k", "sent")
    assert values(flagged_df.filter("NOT is_copy"), "k", "sent") == [
        (None, None),
        ("a", 1),
        ("b", 5),
    ]
    deduplicated_df = deduplicate_with_counts(
        df, ["k"], sent=build_first_value_expr("sent", ["sent"])
    )
    assert values(deduplicated_df, "k", "sent", "copies") == [
        (None, None, 2),
        ("a", 1, 12),
        ("b", 5, 1),
    ]


@pytest.mark.parametrize("within", [(), ("g",)])
def test_row_numbers_match_window_function_when_ties_span_range_partitions(
    spark, configure, within
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )
    rng = random.Random(3)
    rows = [
        (rng.choice("aab") if i % 9 else None, rng.choice([1, 1, 1, 2, 3, None]), i % 2)
        for i in range(300)
    ]
    df = make_df(spark, "g STRING, v INT, w INT", rows).repartition(6)
    window_expr = f"row_number() OVER ({'PARTITION BY g' if within else ''} ORDER BY v DESC NULLS LAST, w)"
    numbered_df = add_row_numbers(df, "n", [*descending("v"), *ascending("w")], within)
    assert values(numbered_df, *within, "v", "w", "n") == values(
        df, *within, "v", "w", window_expr
    )


def test_count_within_days_uses_inclusive_window_bounds(spark):
    rows = [(1, date(2026, 1, day), day != 9) for day in (1, 8, 8, 9, 16)]
    counts_df = count_within_days(
        make_df(spark, "k INT, day DATE, counted BOOLEAN", rows),
        "n",
        ["k"],
        "day",
        "counted",
        7,
    )
    assert [n for _, n in values(counts_df, "day", "n")] == [3, 3, 3, None, 1]


@pytest.mark.parametrize("reach", [0, 3])
def test_amount_search_matches_brute_force(spark, reach):
    rng = random.Random(reach)
    candidates = [
        (rng.randrange(2), rng.randrange(-330, 330), rng.randrange(50))
        for _ in range(400)
    ]
    probes = [(pool, cents) for pool in range(3) for cents in range(-340, 340)]
    results = search_amounts(
        make_df(spark, "pool INT, cents BIGINT", [*probes, (0, None)]),
        make_df(spark, "pool INT, cents BIGINT, offer INT", candidates),
        Decimal(reach) / 100,
    ).collect()

    def reference_search(pool, cents):
        matches = [
            (c, offer)
            for p, c, offer in candidates
            if p == pool and cents is not None and abs(c - cents) <= reach
        ]
        below = min(
            (m for m in matches if m[0] <= cents),
            key=lambda m: (-m[0], m[1]),
            default=None,
        )
        above = min((m for m in matches if m[0] >= cents), default=None)
        return (
            len(matches) or None,
            min((offer for _, offer in matches), default=None),
            below,
            above,
        )

    assert len(results) == len(probes) + 1
    for row in results:
        assert (row.matches, row.first, row.below, row.above) == reference_search(
            row.pool, row.cents
        )


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    components = dict(
        connected_components(make_df(spark, "node INT, neighbor INT", edges)).collect()
    )
    assert components == {
        **dict.fromkeys(range(101, 400), 100),
        **dict.fromkeys([*range(501, 700), 999], 500),
        2: 1,
    }


def reference_greedy_match(rows, slot_offsets, tolerance_cents):
    """Greedily match (pool, slot, item, cents) rows, taking candidate pairs with the closest amounts first."""
    candidates = sorted(
        (abs(a[3] + b[3]), a[2], b[2])
        for a, b in product(rows, rows)
        if a[0] == b[0]
        and b[1] - a[1] in slot_offsets
        and a[3] < 0 < b[3]
        and abs(a[3] + b[3]) <= tolerance_cents
    )
    partners = {}
    for _, negative, positive in candidates:
        if negative not in partners and positive not in partners:
            partners |= {negative: positive, positive: negative}
    return partners


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(-6, 6)), max_size=25),
    st.sampled_from([(0,), (-1, 1)]),
)
def test_greedy_pairing_within_pool_matches_reference(pool_rows, slot_offsets):
    partners = find_greedy_partners(
        [slot for slot, _ in pool_rows],
        [cents for _, cents in pool_rows],
        slot_offsets,
        2,
    )
    rows = [(0, slot, item, cents) for item, (slot, cents) in enumerate(pool_rows)]
    assert {
        item: partner for item, partner in enumerate(partners) if partner >= 0
    } == reference_greedy_match(rows, slot_offsets, 2)


@pytest.mark.parametrize(
    ("steps", "block_rows"), [((0,), 1000), ((0,), 45), ((-1, 1), 70)]
)
def test_greedy_pairing_matches_reference_when_pools_exceed_block_size(
    spark, steps, block_rows
):
    rng = random.Random(block_rows)

    def sample_amount():
        return (
            -rng.choice([10, 12, 12, 14, 17, 40])
            if rng.random() < 0.5
            else rng.choice([11, 13, 13, 15, 17])
        )

    rows = [
        (int(item % 9 == 0), rng.randrange(2 * len(steps) - 1), item, sample_amount())
        for item in range(140)
    ]
    candidates_df = make_df(spark, "pool INT, slot INT, item INT, cents BIGINT", rows)
    paired_df = pair_greedily(candidates_df, Decimal("0.02"), steps, block_rows)
    assert values(paired_df, "item", "partner") == sorted(
        reference_greedy_match(rows, steps, 2).items()
    )


@pytest.mark.parametrize("pairs", [30, 3000])
def test_independent_pairs_are_matched_in_one_pass_over_two_row_pools(
    spark, monkeypatch, pairs
):
    max_pool_sizes = []
    original_settle = matching._settle

    def spy_on_settle(df, slot_offsets):
        max_pool_sizes.append(max(values(df.groupBy("pool").count(), "count")))
        return original_settle(df, slot_offsets)

    monkeypatch.setattr(matching, "_settle", spy_on_settle)
    amounts = [
        cents
        for n in range(pairs)
        for cents in (-1000 - 317 * n, 1000 + 317 * n + n % 101)
    ]
    candidates_df = make_df(
        spark, "item INT, cents BIGINT", enumerate(amounts)
    ).selectExpr("*", "0 AS pool", "0 AS slot")
    paired_df = pair_greedily(candidates_df, Decimal("1.00"), block_rows=20)
    assert values(paired_df, "item", "partner") == [
        (item, item ^ 1) for item in range(2 * pairs)
    ]
    assert max_pool_sizes == [2]


def test_as_of_join_matches_range_join_for_short_and_long_periods(spark):
    start_days = accumulate(
        [1, 1, 15, 16, 17, 40, 365, 366, 367, 368, 900, 1], initial=-60
    )
    changes_df = make_df(spark, "k INT, n INT", [(1, n) for n in start_days] + [(2, 5)])
    periods_df = build_validity_periods(
        changes_df.selectExpr("*", "date_from_unix_date(n) AS effective_from"), ["k"]
    )
    days_df = spark.range(-100, 2600).selectExpr(
        "explode(array(1, 2, 3)) AS k", "date_from_unix_date(id) AS day"
    )
    expected_df = look_up(
        days_df, periods_df, ["k"], where="day BETWEEN effective_from AND effective_to"
    )
    assert values(
        join_as_of(days_df, periods_df, ["k"], "day"), "k", "day", "n"
    ) == values(expected_df, "k", "day", "n")


def test_fuzzy_search_matches_cross_join_across_string_lengths(spark):
    rng = random.Random(5)

    def add_typos(word):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(word) + 1)
            word = (
                word[:position]
                + rng.choice(["", "A", "B"])
                + word[position + rng.randrange(2) :]
            )
        return word

    lengths = (1, 2, 3, 6, 30, 31, 32, 33, 34, 35, 300)
    candidate_words = {
        "".join(rng.choices("ABC", k=length)) for length in lengths for _ in range(4)
    }
    noisy_words = {
        add_typos(word) for word in sorted(candidate_words) for _ in range(8)
    }
    texts_df = make_df(spark, "text STRING", [(word,) for word in noisy_words])
    candidates_df = make_df(
        spark, "candidate STRING", [(word,) for word in candidate_words]
    )
    all_pairs_df = texts_df.crossJoin(candidates_df).selectExpr(
        "*", "levenshtein(text, candidate) AS distance"
    )
    columns = ("text", "candidate", "distance")
    assert values(find_similar_texts(texts_df, candidates_df, 2), *columns) == values(
        all_pairs_df.filter("distance <= 2"), *columns
    )
