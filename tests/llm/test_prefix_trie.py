"""All chat turns in this module are synthetic test data."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from tallywright.llm import digests, prefix_trie, queries
from tests.builders import make_df, values
from tests.llm.corpora import with_conflicting_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
REPORT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def checksum(ids):
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def reference_report(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = {prefix[:-1] for prefix in ids_by_prefix if prefix}

    def build_row(prefix):
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        return (
            min(ids_by_prefix[prefix]),
            len(prefix),
            min(ids_by_prefix[prefix[:-1]]) if prefix else None,
            len(ids_by_prefix[prefix]),
            sum(len(node) == len(prefix) + 1 for node in subtree),
            sum(node not in parents for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1].encode().split())
                for node in subtree
                if node
            ),
            checksum(
                conv_id
                for conv_id in ids_by_prefix[prefix]
                if len(conversations[conv_id]) == len(prefix)
            ),
        )

    return sorted(map(build_row, ids_by_prefix))


def make_branching_conversations(rng, count):
    """Generate conversations that extend prefixes of earlier ones, using a small turn pool so turns recur often."""
    turns = [
        (role, text)
        for role in ("user", "", "us")
        for text in ("", "er", "a  b\tc\n", "no\xa0break")
    ]
    conversations = {}
    for conv_id in rng.sample(range(-50, 3000), count):
        prefix = rng.choice([[], *conversations.values()])[: rng.randrange(30)]
        conversations[conv_id] = prefix + rng.choices(
            turns, k=rng.choice([0, 0, 1, 2, 9])
        )
    return conversations


def to_dataframes(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_df(spark, TURN_SCHEMA, rows).repartition(3), make_df(
        spark, "conv_id long", zip(conversations)
    )


def test_report_matches_reference_trie(spark):
    conversations = {**make_branching_conversations(Random(0), 150), 4000: []}
    assert max(map(len, conversations.values())) > 2 * prefix_trie.TURNS_PER_BLOCK
    assert values(
        queries.build_trie_report(*to_dataframes(spark, conversations)), *REPORT_COLUMNS
    ) == reference_report(conversations)


@pytest.mark.parametrize("block_turns", [1, 3])
def test_results_are_independent_of_block_and_range_size(
    spark, monkeypatch, block_turns
):
    monkeypatch.setattr(prefix_trie, "ROWS_PER_RANGE", 2)
    conversations = make_branching_conversations(Random(block_turns), 60)
    trie = prefix_trie.build_trie(*to_dataframes(spark, conversations), block_turns)
    assert values(trie.nodes, *REPORT_COLUMNS[:-1]) == [
        row[:-1] for row in reference_report(conversations)
    ]


def test_counts_match_reference_for_duplicate_reordered_and_prefix_conversations(spark):
    paths = [
        "ab",
        "abc",
        "abc",
        "abcde",
        "ba",
        "ba",
        "bad",
        "aa",
        "bb",
        "bb",
        "abdd",
        "abde",
    ]
    conversations = {
        conv_id: [("user", f"say {char}") for char in path]
        for conv_id, path in enumerate(paths)
    }
    trie = prefix_trie.build_trie(*to_dataframes(spark, conversations), block_turns=2)
    assert values(trie.nodes, *REPORT_COLUMNS[:-1]) == [
        row[:-1] for row in reference_report(conversations)
    ]
    end_counts = values(trie.nodes, "conv_id", "depth", "n_ends")
    assert all(
        n_ends == paths.count(paths[conv_id][:depth])
        for conv_id, depth, n_ends in end_counts
    )


def test_handles_skewed_terminal_nodes_and_duplicate_conversation_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "ROWS_PER_RANGE", 4)
    monkeypatch.setattr(digests, "MOST_IDS_HELD", 4)
    conversations = {
        conv_id: [("user", "hello there")] * (conv_id % 3) for conv_id in range(30)
    }
    turns_df, conv_ids_df = to_dataframes(spark, conversations)
    conv_ids_df = conv_ids_df.union(spark.range(30).selectExpr("id % 2 AS conv_id"))
    assert values(
        queries.build_trie_report(turns_df, conv_ids_df), *REPORT_COLUMNS
    ) == reference_report(conversations)


def test_long_conversations_share_prefix_until_last_turn(spark):
    text_expr = "if(id < 79998, 'two words', string(id))"
    turns_df = spark.range(80_000).selectExpr(
        "id % 2 AS conv_id",
        "id DIV 2 AS turn",
        "'user' AS role",
        f"{text_expr} AS text",
    )
    nodes_df = prefix_trie.build_trie(turns_df).nodes
    assert nodes_df.count() == 40_002
    assert nodes_df.filter(
        "n_convs = 2 AND (n_leaves <> 2 OR saved_tokens <> 2 * (40000 - greatest(depth, 1)))"
    ).isEmpty()
    assert values(nodes_df.filter("n_children <> 1"), "depth", "n_children") == [
        (39_999, 2),
        (40_000, 0),
        (40_000, 0),
    ]


def test_handles_edge_case_rows_and_joins_nodes_back_to_turns(spark):
    rows = [
        (1, 5, "user", "word " * 2_000_000),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 0, "", ""),
    ]
    rows += [(None, 1, "", None), (None, 2, "user", rows[0][3])]
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, rows), "depth", "digest", "block", "words", "node"
    )
    nodes_df = prefix_trie.with_turns(prefix_trie.build_trie(turns_df).nodes, turns_df)
    assert values(
        nodes_df,
        "depth",
        "conv_id",
        "parent_conv_id",
        "n_convs",
        "saved_tokens",
        "role",
        "length(text)",
    ) == [
        (0, 1, None, 3, 2_000_000, None, None),
        (1, 1, 1, 3, 2_000_000, "", 0),
        (2, 1, 1, 2, 2_000_000, "user", 10_000_000),
        (2, 2, 1, 1, 0, "", 0),
    ]


def test_breaks_turn_order_ties_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    assert values(
        prefix_trie.build_trie(make_df(spark, TURN_SCHEMA, rows)).nodes, "n_convs"
    ) == [2, 2, 2]


def test_empty_input_returns_no_nodes(spark):
    assert queries.build_trie_report(make_df(spark, TURN_SCHEMA, [])).collect() == []


def test_hashes_large_group_in_numeric_order_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    members_df = spark.range(-30_000, 30_000).selectExpr(
        "id % 1000 = 0 AS rare", "nullif(id, 5) AS member"
    )
    ids = [member_id for member_id in range(-30_000, 30_000) if member_id != 5]
    expected = [
        (
            rare,
            checksum(member_id for member_id in ids if (member_id % 1000 == 0) == rare),
        )
        for rare in (False, True)
    ]
    assert (
        values(
            digests.compute_id_digests(members_df, "rare", "member"), "rare", "sha256"
        )
        == expected
    )
    assert (
        values(
            digests.compute_id_digests(members_df, "rare", "member", len(ids)),
            "rare",
            "sha256",
        )
        == expected
    )
