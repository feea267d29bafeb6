"""Build a trie of conversation prefixes, showing what a prefix cache would share or training would see repeatedly.

A turn's id is a 128-bit hash of its role and text, and a node's id is the XOR of the turn ids on its path, each
hashed with its depth (Zobrist, 1970). A conversation is pivoted into rows of ``block_turns`` positional id columns.
``ROLLUP`` over those columns aggregates every prefix at once, and ``grouping_id`` identifies a result row's prefix. A
longer conversation continues in additional rows, each keyed by the node at which the previous block ended. That node is
a running XOR, so all blocks go through the same aggregation regardless of conversation length.

Subtree sums need no traversal either. A node with a single conversation has one leaf and no savings, so only shared
nodes matter. Each is owned by its smallest ``conv_id``, and the nodes a conversation owns form a contiguous segment of
its path. A subtree's total is therefore the sum over all nodes owned by the conversations passing through its root,
minus the root's ancestors that have the same owner as the root. This takes a second ``ROLLUP``, over the owners only.

Texts are hashed map-side and never shuffled. Partial aggregation before each shuffle limits skew from hot nodes. A
single shuffle builds the blocks of all conversations with up to ``ROWS_PER_RANGE`` turns; longer conversations are
numbered and aggregated in range buckets.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, asc_nulls_first, expr

from tallywright.llm.mixing import WORD_COUNT_EXPR
from tallywright.operators.frames import extend, project, stack, summarize
from tallywright.operators.joins import look_up
from tallywright.operators.ranking import add_row_numbers
from tallywright.sources.scratch import materialize_with_cleanup, materialize

TURNS_PER_BLOCK = 8
ROWS_PER_RANGE = 4096

_ROOT_NODE = "named_struct('high', 0L, 'low', 0L)"
_TURN_HASH_EXPRS = {
    "high": "xxhash64(bigint({depth}), {turn}.digest)",
    "low": "xxhash64({turn}.digest, bigint({depth}))",
}
_BLOCK_HASH_COLUMNS = {"high": "step.high", "low": "step.low"}


@dataclass(frozen=True)
class PrefixTrie:
    """``endings`` maps each ``conv_id`` to the ``node`` at which it ends. ``nodes`` has one row per distinct prefix:

    * ``node``, ``parent`` and ``depth``: the node's position; the root has depth 0 and a null parent.
    * ``conv_id`` and ``parent_conv_id``: the smallest conversation id passing through the node, and through its parent.
    * ``n_convs`` and ``n_ends``: the number of conversations with this prefix, and how many of them end here.
    * ``n_children`` and ``n_leaves``: the number of direct children, and of leaves in the subtree.
    * ``words``: the word count of the node's own turn.
    * ``saved_tokens``: the sum of ``words * (n_convs - 1)`` over the subtree.
    * ``digest``: the hash of the turn's role and text, used as a join key by :func:`with_turns`.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_turns: int = TURNS_PER_BLOCK,
) -> PrefixTrie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), ordering each conversation by ``turn``.

    ``conversations`` may supply additional ``conv_id`` values; those with no turns end at the root. A null ``turn``
    sorts first and ties are broken by digest, so the result is independent of row order. Duplicate rows count as
    separate turns. A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation, which
    sorts last. Each text is hashed in full, after which its length adds no cost. Other columns are ignored. With no
    conversations the trie has no nodes, not even the root.
    """
    blocks = materialize_with_cleanup(
        turns.sparkSession,
        "turn-blocks",
        lambda: _build_blocks(turns, conversations, block_turns),
    )
    nodes = materialize_with_cleanup(
        turns.sparkSession, "trie", lambda: _build_nodes(blocks, block_turns)
    )
    last_blocks = blocks.filter(f"length <= (block + 1) * {block_turns}")
    return PrefixTrie(
        nodes,
        project(
            last_blocks,
            "conv_id",
            node=_build_xor_expr("anchor", _get_block_columns(block_turns)),
        ),
    )


def with_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's turn, from its smallest ``conv_id``. Both are null for the root."""
    hashed_turns = _with_digest(turns).select("conv_id", "digest", "role", "text")
    matched_turns = look_up(
        hashed_turns,
        nodes.select("conv_id", "digest"),
        ["conv_id", "digest"],
        "semi",
        match_nulls=True,
    )
    return look_up(
        nodes, matched_turns.distinct(), ["conv_id", "digest"], match_nulls=True
    )


def _get_block_columns(block_turns: int) -> dict[str, str]:
    """Map each positional column of a block to a SQL expression for its turn's depth."""
    return {
        f"turn_{position}": f"block * {block_turns} + {position + 1}"
        for position in range(block_turns)
    }


def _build_xor_expr(node: str, depths: Mapping[str, str]) -> str:
    """Return SQL that XORs ``node`` with turns hashed at their depths, adding or removing them. Null turns are skipped."""

    def build_field_expr(field: str) -> str:
        hashes = {
            turn: _TURN_HASH_EXPRS[field].format(turn=turn, depth=depth)
            for turn, depth in depths.items()
        }
        return " ^ ".join(
            [
                f"{node}.{field}",
                *(f"if({turn} IS NULL, 0L, {hashes[turn]})" for turn in hashes),
            ]
        )

    return f"named_struct('high', {build_field_expr('high')}, 'low', {build_field_expr('low')})"


def _with_digest(turns: DataFrame) -> DataFrame:
    filled = project(
        turns,
        "conv_id",
        "turn",
        role="coalesce(string(role), '')",
        text="coalesce(string(text), '')",
    )
    return extend(
        filled,
        digest="left(unhex(sha2(concat(octet_length(role), ':', role, text), 256)), 16)",
    )


def _build_blocks(
    turns: DataFrame, conversations: DataFrame | None, block_turns: int
) -> DataFrame:
    """Return one row per ``conv_id`` and ``block``: its turns, the conversation ``length``, and the preceding ``anchor`` node."""
    hashed_turns = project(
        _with_digest(turns), "conv_id", "turn", "digest", words=WORD_COUNT_EXPR
    )
    # Each entry in conversations adds a placeholder row with a null digest, which stays at depth 0.
    placeholders = [] if conversations is None else [conversations.select("conv_id")]
    digests = materialize(stack([hashed_turns, *placeholders]), "turns")
    sizes = summarize(digests, ["conv_id"], n_rows="count(*)", length="count(digest)")
    long_conversations = sizes.filter(f"n_rows > {ROWS_PER_RANGE}").drop("n_rows")
    if long_conversations.count():
        long_conversations = materialize(long_conversations, "long-conversations")
        short_df, long_df = (
            look_up(digests, long_conversations, ["conv_id"], how, match_nulls=True)
            for how in ("anti", "semi")
        )
        blocks = stack(
            [
                _build_short_conversation_blocks(short_df, block_turns),
                _build_long_conversation_blocks(
                    long_df, long_conversations, block_turns
                ),
            ]
        )
    else:
        blocks = _build_short_conversation_blocks(digests, block_turns)
    return project(
        blocks,
        "conv_id",
        "block",
        *_get_block_columns(block_turns),
        "length",
        anchor="struct(high, low)",
    )


def _build_short_conversation_blocks(digests: DataFrame, block_turns: int) -> DataFrame:
    running_window = "PARTITION BY conv_id ORDER BY turn NULLS FIRST, digest NULLS FIRST ROWS UNBOUNDED PRECEDING"
    blocks = _pivot_to_blocks(
        extend(digests, depth=f"count(digest) OVER ({running_window})"), block_turns
    )
    return extend(
        _with_preceding_aggregates(blocks, "block", "bit_xor", _BLOCK_HASH_COLUMNS),
        length="max(reached) OVER (PARTITION BY conv_id)",
    )


def _build_long_conversation_blocks(
    digests: DataFrame, lengths: DataFrame, block_turns: int
) -> DataFrame:
    order_by = [asc_nulls_first("turn"), asc("digest")]
    numbered_turns = add_row_numbers(
        digests.filter("digest IS NOT NULL"), "depth", order_by, within=["conv_id"]
    )
    blocks = materialize(
        _pivot_to_blocks(
            stack([numbered_turns, project(lengths, "conv_id", depth="0L")]),
            block_turns,
        ),
        "blocks",
    )
    return look_up(
        _with_bucketed_preceding_aggregates(
            blocks, "block", "bit_xor", _BLOCK_HASH_COLUMNS
        ),
        lengths,
        ["conv_id"],
        match_nulls=True,
    )


def _pivot_to_blocks(numbered_turns: DataFrame, block_turns: int) -> DataFrame:
    """Pivot numbered turns into blocks, each with its maximum depth (``reached``) and the XOR of its turn hashes (``step``)."""
    columns = _get_block_columns(block_turns)
    with_block = extend(
        numbered_turns, block=f"greatest(depth - 1, 0) DIV {block_turns}"
    )
    turn_exprs = {
        column: f"any_value(struct(digest, words)) FILTER (WHERE depth = {depth})"
        for column, depth in columns.items()
    }
    return extend(
        summarize(with_block, ["conv_id", "block"], **turn_exprs, reached="max(depth)"),
        step=_build_xor_expr(_ROOT_NODE, columns),
    )


def _build_preceding_agg_expr(
    aggregate: str, value: str, partition_by: str, order_by: str
) -> str:
    window = f"PARTITION BY {partition_by} ORDER BY {order_by} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce({aggregate}({value}) OVER ({window}), 0L)"


def _with_preceding_aggregates(
    rows: DataFrame, place: str, aggregate: str, values: Mapping[str, str]
) -> DataFrame:
    """Add aggregates over the preceding rows of each short conversation, ordered by ``place``, or 0 if there are none."""
    return extend(
        rows,
        **{
            name: _build_preceding_agg_expr(aggregate, value, "conv_id", place)
            for name, value in values.items()
        },
    )


def _with_bucketed_preceding_aggregates(
    rows: DataFrame, place: str, aggregate: str, values: Mapping[str, str]
) -> DataFrame:
    """Like :func:`_with_preceding_aggregates`, but avoids putting a whole long conversation in one window partition."""
    bucketed = extend(
        rows,
        _range=f"{place} DIV {ROWS_PER_RANGE}",
        **{f"_{name}": values[name] for name in values},
    )
    bucket_totals = summarize(
        bucketed,
        ["conv_id", "_range"],
        **{name: f"{aggregate}(_{name})" for name in values},
    )
    # Carry the total of the preceding buckets into each bucket as an extra row, whose null position sorts first.
    carry_exprs = {
        f"_{name}": _build_preceding_agg_expr(aggregate, name, "conv_id", "_range")
        for name in values
    }
    carry_rows = project(bucket_totals, "conv_id", "_range", **carry_exprs).filter(
        "_range > 0"
    )
    running_exprs = {
        name: _build_preceding_agg_expr(
            aggregate, f"_{name}", "conv_id, _range", f"{place} NULLS FIRST"
        )
        for name in values
    }
    aggregated = extend(stack([bucketed, carry_rows]), **running_exprs)
    return aggregated.filter(f"{place} IS NOT NULL").drop(
        "_range", *(f"_{name}" for name in values)
    )


def _aggregate_by_prefix(
    blocks: DataFrame, block_turns: int, /, **measures: str
) -> DataFrame:
    """Aggregate ``measures`` over the conversations passing through each ``node``, adding its ``depth`` and ``last`` turn."""
    columns = _get_block_columns(block_turns)
    aggregates = {**measures, "level": f"{block_turns} - bit_count(grouping_id())"}
    rollup_df = blocks.rollup("block", "anchor", *columns).agg(
        *(expr(f"{v} AS {k}") for k, v in aggregates.items())
    )
    rollup_df = extend(rollup_df, last=f"get(array({', '.join(columns)}), level - 1)")
    # The empty prefix is the root in the first block; in later blocks it duplicates the previous block's last node.
    prefixes = rollup_df.filter("last IS NOT NULL OR level = 0 AND block = 0")
    return project(
        prefixes,
        *measures,
        "last",
        node=_build_xor_expr("anchor", columns),
        depth=f"block * {block_turns} + level",
    )


def _build_nodes(blocks: DataFrame, block_turns: int) -> DataFrame:
    prefix_stats = _aggregate_by_prefix(
        blocks,
        block_turns,
        conv_id="min(conv_id)",
        n_convs="count(*)",
        longest="max(length)",
    )
    prefixes = project(
        prefix_stats,
        "node",
        "depth",
        "conv_id",
        "n_convs",
        "last.digest",
        parent=f"if(depth > 0, {_build_xor_expr('node', {'last': 'depth'})}, NULL)",
        is_leaf="longest = depth",
        words="coalesce(last.words, 0L)",
        saving="(n_convs - 1) * words",
    )
    prefixes = materialize(prefixes, "prefixes")
    shared = prefixes.filter("n_convs > 1").select(
        "node", "conv_id", "depth", "n_convs", "saving"
    )
    shared = materialize(shared, "shared-prefixes")
    with_parent_owner = look_up(
        prefixes,
        project(shared, parent="node", shared_with="struct(conv_id)"),
        ["parent"],
    )
    subtree_stats = _compute_subtree_stats(
        shared, with_parent_owner.filter("shared_with IS NOT NULL"), blocks, block_turns
    )
    return project(
        look_up(with_parent_owner, materialize(subtree_stats, "subtrees"), ["node"]),
        "node",
        "parent",
        "conv_id",
        "depth",
        "n_convs",
        "words",
        "digest",
        parent_conv_id="if(depth > 0, coalesce(shared_with, struct(conv_id)).conv_id, NULL)",
        n_ends="coalesce(ends, bigint(is_leaf))",
        n_children="coalesce(children, bigint(NOT is_leaf))",
        n_leaves="coalesce(leaves, 1L)",
        saved_tokens="coalesce(saved, 0L)",
    )


def _with_branch_counts(shared: DataFrame, children: DataFrame) -> DataFrame:
    """Count each ``shared`` node's ``children``, conversations ending there (``ends``), and attributed leaves (``tips``)."""
    edges = project(children, node="parent", continuing="n_convs")
    return summarize(
        stack([shared, edges]),
        ["node"],
        **{name: f"max({name})" for name in ("conv_id", "depth", "saving")},
        children="count(continuing)",
        ends="max(n_convs) - coalesce(sum(continuing), 0L)",
        # Count one leaf for each child with a single conversation, or the node itself if it has no children.
        tips="if(count(continuing) = 0, 1L, count_if(continuing = 1))",
    )


def _compute_subtree_stats(
    shared: DataFrame, children: DataFrame, blocks: DataFrame, block_turns: int
) -> DataFrame:
    """Return each ``shared`` node's ``children`` and ``ends`` counts, and its subtree's total ``leaves`` and words ``saved``."""
    branch_counts = materialize(_with_branch_counts(shared, children), "forks")
    owner_totals = summarize(
        branch_counts, ["conv_id"], own_tips="sum(tips)", own_saving="sum(saving)"
    )
    owner_blocks = look_up(blocks, owner_totals, ["conv_id"], "inner")
    prefix_totals = _aggregate_by_prefix(
        owner_blocks,
        block_turns,
        all_tips="sum(own_tips)",
        all_savings="sum(own_saving)",
    )
    add_preceding = (
        _with_preceding_aggregates
        if shared.filter(f"depth > {ROWS_PER_RANGE}").isEmpty()
        else _with_bucketed_preceding_aggregates
    )
    ancestor_totals = add_preceding(
        branch_counts, "depth", "sum", {"tips_above": "tips", "savings_above": "saving"}
    )
    joined = ancestor_totals.join(
        prefix_totals.select("node", "all_tips", "all_savings"), "node"
    )
    subtree_exprs = {
        "leaves": "all_tips - tips_above",
        "saved": "all_savings - savings_above",
    }
    return project(joined, "node", "children", "ends", **subtree_exprs)
