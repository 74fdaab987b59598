"""Chat formatting: render reply trees as conversations in a chat template, with a loss mask.

Each turn consists of ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline. To prevent control token
injection, an extra backslash is inserted wherever ``<`` and ``|`` are adjacent or separated only by backslashes.
All other text is unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    floor,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    nanvl,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from matinee.llm.documents import text_or_empty
from matinee.llm.scratch import scratch_tables, materialize
from matinee.operators.distribution import (
    lookup_join,
    add_row_positions,
    find_skewed_keys,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1_000

_TURN_BUCKET_BITS = 16
_CHUNK_CHARS = 512


def escape(text: Column) -> Column:
    """Escape character sequences that could be mistaken for control tokens."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to recover the original text."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _node_key(id_column: str) -> Column:
    """Build a join key from the tree id and message id. Using a struct makes the join null-safe on both fields."""
    return struct("tree_id", col(id_column).alias("id"))


def link_sequential_turns(messages: DataFrame) -> DataFrame:
    """Build parent links for linear conversations in which ``message_id`` is the turn number. Nulls sort last.

    Turns are linked within id range buckets and then across bucket boundaries, so no task sorts a whole conversation.
    """
    bucket = shiftright(col("message_id").cast("long"), _TURN_BUCKET_BITS).alias(
        "stretch"
    )
    turns = messages.select("tree_id", "message_id", bucket).distinct()
    bucket_window = Window.partitionBy("tree_id", "stretch").orderBy("message_id")
    inner_links = turns.select(
        "tree_id",
        "message_id",
        lag("message_id").over(bucket_window).alias("parent_id"),
    )
    bounds = turns.groupBy("tree_id", "stretch").agg(
        expr("min(message_id) opens"), expr("max(message_id) closes")
    )
    tree_window = Window.partitionBy("tree_id").orderBy(asc_nulls_last("stretch"))
    boundary_links = bounds.select("tree_id", "opens", lag("closes").over(tree_window))
    return (
        inner_links.filter("parent_id is not null")
        .union(boundary_links)
        .withColumn("score", lit(0.0))
    )


def select_best_paths(replies: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Select each tree's top root-to-leaf paths, given ``tree_id``, ``message_id``, ``parent_id`` and ``score``.

    The result has one row per message on a selected path: ``tree_id``, ``branch_rank`` (1-based), ``branch_score``,
    ``leaf_id``, ``message_id`` and ``depth`` (0-based). Paths are ranked by mean score, ignoring nulls. Ties are
    broken by the longer path, then by the smaller leaf id.

    A message with a null or missing parent is a root. Messages in or descended from a cycle are excluded. Rows with
    the same id are merged, taking the maximum parent id and score. A null tree id is treated as a regular tree.

    Ancestors are found by pointer jumping: each self-join doubles the stride, so a 1,000-reply thread takes ten rounds.
    """
    with scratch_tables(replies.sparkSession) as store:
        deduplicated = replies.groupBy("tree_id", "message_id").agg(
            F.max(col("parent_id").cast(dict(replies.dtypes)["message_id"])).alias(
                "parent_id"
            ),
            F.max(nanvl(col("score").cast("double"), lit(None))).alias("score"),
        )
        parent_key = when(isnotnull("parent_id"), _node_key("parent_id"))
        nodes = store(
            deduplicated.select(
                _node_key("message_id").alias("node"),
                parent_key.alias("above"),
                "score",
            )
        )
        node_keys = nodes.select(col("node").alias("above"))
        jumps = store(
            nodes.filter("above is not null")
            .join(node_keys, "above", "left_semi")
            .select("node", "above")
        )
        node_attrs = store(nodes.drop("above").join(jumps, "node", "left"))
        leaves = nodes.join(
            jumps.selectExpr("above as node").distinct(), "node", "left_anti"
        )
        paths = store(leaves.selectExpr("node as leaf", "node", "0L as height"))
        max_edges = (
            jumps.groupBy("node.tree_id").count().agg(F.max("count")).first()[0] or 0
        )
        stride = 1
        while stride <= max_edges and not jumps.isEmpty():
            ancestors = paths.join(jumps, "node").selectExpr(
                "leaf", "above as node", f"height + {stride} as height"
            )
            paths = paths.union(store(ancestors))
            jumps = store(
                jumps.join(jumps.toDF("above", "beyond"), "above").selectExpr(
                    "node", "beyond as above"
                )
            )
            stride *= 2
        branches = paths.join(node_attrs, "node").groupBy("leaf")
        scored = branches.agg(
            *map(
                expr,
                (
                    "avg(score) branch_score",
                    "max(height) top",
                    "any(isnull(above)) rooted",
                ),
            )
        )
        rank_window = Window.partitionBy("leaf.tree_id").orderBy(
            desc("branch_score"), desc("top"), "leaf"
        )
        ranked = scored.filter("rooted").withColumn(
            "branch_rank", row_number().over(rank_window)
        )
        top_paths = paths.join(
            ranked.filter(col("branch_rank") <= paths_per_tree), "leaf"
        )
        columns = (
            "leaf.tree_id",
            "branch_rank",
            "branch_score",
            "leaf.id leaf_id",
            "node.id message_id",
        )
        return materialize(top_paths.selectExpr(*columns, "top - height as depth"))


def _join_small_tree_turns(path_nodes: DataFrame, contents: DataFrame) -> DataFrame:
    """Join messages to their path nodes. Joining on the tree alone avoids reshuffling the text for aggregation."""
    by_tree = path_nodes.groupBy("tree").agg(
        collect_list(struct(*path_nodes.drop("tree").columns)).alias("places")
    )
    matches = inline(F.filter("places", lambda node: node["message"] == col("message")))
    return contents.join(by_tree, "tree").select(
        "tree", matches, "role", "text", expr("0L part"), expr("1L n_parts")
    )


def _join_large_tree_turns(
    path_nodes: DataFrame, contents: DataFrame, turns_per_part: int
) -> DataFrame:
    """Join messages to their path nodes and add ``part`` and ``n_parts``. Each branch is sorted across many tasks."""
    branch_keys = ["tree", "branch_rank"]
    ordered, _ = add_row_positions(
        path_nodes.join(contents, ["tree", "message"]),
        *branch_keys,
        "depth",
        "role",
        "text",
    )
    n_parts = ceil(count("*") / turns_per_part).alias("n_parts")
    branch_stats = materialize(
        ordered.groupBy(*branch_keys).agg(F.min("position").alias("opening"), n_parts)
    )
    part = expr(f"(position - opening) div {turns_per_part}")
    return lookup_join(ordered, branch_stats, branch_keys).withColumn("part", part)


def _format_parts(turns: DataFrame, loss_roles: Sequence[str]) -> DataFrame:
    """Build the formatted ``text`` and ``loss_spans`` for each conversation part."""
    part_keys = ["tree", "branch_rank", "part"]
    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    window = (
        Window.partitionBy(*part_keys)
        .orderBy("depth", "role", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        F.sum(length(header) + col("length") + len(TURN_END)).over(window)
        - col("length")
        - len(TURN_END)
    )
    formatted_turn = struct(
        "start", concat(header, escape(col("text")), lit(TURN_END)).alias("turn")
    )
    span = when(col("role").isin(list(loss_roles)), struct("start", "length"))
    return (
        turns.withColumn("length", length(escape(col("text"))))
        .withColumn("start", start)
        .groupBy(*part_keys, "branch_score", "leaf_id", "n_parts")
        .agg(
            array_join(sort_array(collect_list(formatted_turn))["turn"], "").alias(
                "text"
            ),
            sort_array(collect_list(span)).alias("loss_spans"),
        )
        .select(
            "tree.tree_id",
            "branch_rank",
            "branch_score",
            "leaf_id",
            "part",
            "n_parts",
            "text",
            "loss_spans",
        )
    )


def format_paths(
    paths: DataFrame,
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each path from ``select_best_paths`` as a conversation.

    ``messages`` must have ``tree_id``, ``message_id``, ``role`` and ``text``. The result has the path's columns, the
    formatted ``text`` and its ``loss_spans``: the 0-based ``start`` and the ``length``, in code points, of each text
    whose role is in ``loss_roles``. A null role or text is treated as empty. Rows with the same id each become a turn
    at that position, ordered by role and text.

    Conversations longer than ``turns_per_part`` turns are split across rows so that no task has to hold one in full.
    Each row is a 0-based ``part`` of ``n_parts``, with spans relative to the start of that part. Concatenating the
    parts gives the full text.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs room for at least one turn.")
    join_keys = struct("tree_id").alias("tree"), struct("message_id").alias("message")
    path_nodes = paths.select(
        *join_keys, "branch_rank", "branch_score", "leaf_id", "depth"
    )
    contents = messages.select(
        *join_keys,
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    skewed_keys = find_skewed_keys(
        path_nodes.select("tree").union(contents.select("tree")), "tree", turns_per_part
    )
    if skewed_keys is None:
        return _format_parts(_join_small_tree_turns(path_nodes, contents), loss_roles)
    small_trees = _join_small_tree_turns(
        *(df.join(skewed_keys, "tree", "left_anti") for df in (path_nodes, contents))
    )
    large_trees = _join_large_tree_turns(
        *(df.join(skewed_keys, "tree", "left_semi") for df in (path_nodes, contents)),
        turns_per_part,
    )
    return _format_parts(small_trees, loss_roles).union(
        _format_parts(large_trees, loss_roles)
    )


def format_trees(
    messages: DataFrame,
    paths_per_tree: int = 1,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Apply ``select_best_paths`` and then ``format_paths``. The input must have the columns required by both."""
    return format_paths(
        select_best_paths(messages, paths_per_tree),
        messages,
        loss_roles,
        turns_per_part,
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the original text of each loss span from a formatted conversation.

    Locating a code point in UTF-8 requires a scan from the start of the string, so the text is split into chunks once
    and each span is read only from the chunks it overlaps.
    """

    def extract_span(span: Column, chunks: Column) -> Column:
        first_chunk = floor(span["start"] / _CHUNK_CHARS)
        offset = span["start"] % _CHUNK_CHARS
        chunk_text = array_join(
            F.slice(
                chunks, first_chunk + 1, ceil((offset + span["length"]) / _CHUNK_CHARS)
            ),
            "",
        )
        return unescape(substr(chunk_text, offset + 1, span["length"]))

    wrapped_chunks = array(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    )
    return transform(
        wrapped_chunks,
        lambda chunks: transform(loss_spans, lambda span: extract_span(span, chunks)),
    )[0]
