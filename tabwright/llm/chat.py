"""Convert reply trees into training conversations using only DataFrame operations.

Pointer-doubling self-joins resolve each message's path to its root in O(log(max depth)) iterations.
Branches are ranked by score before they are expanded into messages, so the cost of a tree with
many leaves scales with its size rather than with its leaf count times its depth.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.support.frames import IntermediateTables, text_or_empty

# Maximum number of a conversation's turn numbers that are sorted in one window partition.
STRETCH_TURNS = 1 << 16


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the format of a turn: ``turn_start``, role, ``role_end``, text, ``turn_end``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of
    every marker and ``reserved`` string. This is lossless and prevents text from being parsed as a marker.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string needs two or more characters and no backslash."
            )
        for marker in (self.role_end, self.turn_end):
            if any(marker.startswith(marker[pos:]) for pos in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it begins, so its position after a text would be ambiguous."
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        prefix_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *prefix_patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format flat conversations (``conv_id``, ``turn``, ``role``, ``text``), where each turn replies to the previous one.

    Each is treated as a single-branch reply tree, and the output has the columns of ``format_reply_trees``.
    Every row is included, even duplicates. Null turn numbers sort last, and ties are broken by role,
    then text. A null role or text is treated as empty. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces no rows.
    """
    node = F.struct(F.col("conv_id").alias("tree_id"), F.col("turn").alias("id"))
    contents = turns.select(node.alias("node"), "role", "text")
    return _format_paths(
        _select_best_paths(
            _link_to_previous_turn(contents.select("node").distinct()), branches=1
        ),
        contents,
        template,
    )


def format_reply_trees(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, or all paths if ``branches`` is None.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. A path's score is the mean of its messages' scores. Ties go to the
    longer path, then to the smaller leaf id. Each output row has ``tree_id``, ``leaf_id``, ``rank``,
    ``score``, ``n_turns``, ``formatted`` and ``loss_mask``. The mask holds the zero-based ``start``
    and the ``length``, in code points, of each text whose role is in the template's ``loss_roles``.

    A null role or text is treated as empty, and a null or NaN score as 0. Null is a valid id.
    A message whose parent is null or missing is a root. Rows are deduplicated by message id, keeping
    the minimum by parent, score, role and text. Messages in or below a cycle have no root and are
    excluded. Empty input produces no rows. Each path becomes one string, which must fit in a row.
    """
    node = F.struct("tree_id", F.col("message_id").alias("id"))
    parent_id = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    parent = F.when(parent_id.isNotNull(), F.struct("tree_id", parent_id.alias("id")))
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    content_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    normalised = messages.select(
        node.alias("node"), parent.alias("parent"), score.alias("score"), *content_cols
    )

    def deduplicate_messages(*col_names: str) -> DataFrame:
        return (
            normalised.groupBy("node")
            .agg(F.min(F.struct(*col_names)).alias("least"))
            .select("node", "least.*")
        )

    contents = deduplicate_messages("parent", "score", "role", "text").select(
        "node", "role", "text"
    )
    return _format_paths(
        _select_best_paths(deduplicate_messages("parent", "score"), branches),
        contents,
        template,
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(
            F.substr(turn, F.lit(len(template.turn_start) + 1)),
            re.escape(template.role_end),
            2,
        )
        return F.struct(
            template.unescape(parts[0]).alias("role"),
            template.unescape(parts[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(template.turn_end)), ""), parse_turn
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Extract the original text covered by each span of a loss mask."""

    def extract_span(code_points: Column, span: Column) -> Column:
        # Also decode the character before the span, so that a leading U+FEFF is not treated as a byte order mark.
        with_previous = F.decode(
            F.substring(code_points, 4 * span["start"] - 3, 4 * span["length"] + 4),
            "UTF-32",
        )
        return template.unescape(F.substr(with_previous, F.lit(2)))

    # Encode once as fixed-width UTF-32, so that each span can be located without scanning the preceding text.
    fixed_width = F.array(F.encode(formatted, "UTF-32"))
    return F.transform(
        fixed_width,
        lambda encoded: F.transform(
            loss_mask, lambda span: extract_span(encoded, span)
        ),
    )[0]


def _link_to_previous_turn(nodes: DataFrame) -> DataFrame:
    """Set each node's ``parent`` to the previous turn. Turns are bucketed, and only bucket bounds are sorted per conversation."""
    bucket = F.struct(
        "node.tree_id", F.floor(F.col("node.id") / STRETCH_TURNS).alias("number")
    )
    nodes = nodes.withColumn("stretch", bucket)
    turn_window = Window.orderBy(F.asc_nulls_last("node.id"))
    intra_bucket_links = nodes.select(
        "node", F.lag("node").over(turn_window.partitionBy("stretch")).alias("parent")
    )
    bucket_bounds = nodes.groupBy("stretch").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    cross_bucket_links = bucket_bounds.select(
        "node",
        F.lag("last").over(turn_window.partitionBy("node.tree_id")).alias("parent"),
    )
    return cross_bucket_links.union(
        intra_bucket_links.filter("parent IS NOT NULL")
    ).withColumn("score", F.lit(0.0))


def _select_best_paths(replies: DataFrame, branches: int | None) -> DataFrame:
    """Return one row per ``node`` of each selected ``path``, with the path ``score`` and the ``height`` above the leaf."""
    tables = IntermediateTables(replies.sparkSession, "reply-trees")
    replies = tables.store(replies, "replies")
    levels = _build_ancestor_tables(replies, tables)
    rooted_nodes = reduce(
        DataFrame.union, (level.filter("ancestor IS NULL") for level in levels)
    )
    parent_nodes = replies.selectExpr("parent AS node", "true AS answered").distinct()
    # An anti join would be pushed through the union and run once for every level.
    leaves = rooted_nodes.join(parent_nodes, "node", "left").filter("answered IS NULL")

    mean_score = F.col("total") / F.col("depth")
    rank_window = Window.partitionBy("node.tree_id").orderBy(
        mean_score.desc(), F.desc("depth"), "node.id"
    )
    ranked = leaves.withColumn("rank", F.row_number().over(rank_window))
    if branches is not None:
        ranked = ranked.filter(F.col("rank") <= branches)
    # Exclude the score from the key: Spark normalises doubles in grouping keys, which would cause another shuffle.
    path = F.struct("node.tree_id", F.col("node.id").alias("leaf_id"), "rank")
    path_nodes = ranked.select(
        path.alias("path"),
        mean_score.alias("score"),
        "node",
        F.lit(0).cast("long").alias("height"),
    )

    # Every height is a unique sum of distinct powers of two, so each message in a path is emitted exactly once.
    for power, level in reversed(list(enumerate(levels[:-1]))):
        ancestors = level.filter("ancestor IS NOT NULL").select("node", "ancestor")
        stack_expr = (
            f"stack(2, node, height, ancestor, height + {1 << power}) AS (node, height)"
        )
        path_nodes = (
            path_nodes.join(ancestors, "node", "left")
            .selectExpr("path", "score", stack_expr)
            .filter("node IS NOT NULL")
        )
    return tables.store(path_nodes, "paths")


def _build_ancestor_tables(
    replies: DataFrame, tables: IntermediateTables
) -> list[DataFrame]:
    """Build binary lifting tables: level k has each unresolved node's 2^k-th ``ancestor``, or null if past the root.

    ``depth`` and ``total`` are the count and summed score of the messages from the node up to, but excluding, that ancestor.
    """
    parent_lookup = replies.select(
        F.col("node").alias("parent"), F.col("node").alias("ancestor")
    )
    children = replies.filter("parent IS NOT NULL").join(
        parent_lookup, "parent", "left"
    )
    linked = children.unionByName(
        replies.filter("parent IS NULL"), allowMissingColumns=True
    )
    levels = [
        tables.store(
            linked.selectExpr("node", "ancestor", "1L AS depth", "score AS total"),
            "ancestors",
        )
    ]

    previous_count = None
    while True:
        unresolved = levels[-1].filter("ancestor IS NOT NULL")
        unresolved_count = unresolved.count()
        # If an iteration resolves no nodes to a root, the remaining nodes are in or below cycles.
        if unresolved_count in (0, previous_count):
            return levels
        ancestor_lookup = reduce(
            DataFrame.union,
            (level.filter("ancestor IS NULL") for level in levels[:-1]),
            levels[-1],
        )
        joined = unresolved.alias("low").join(
            ancestor_lookup.alias("high"), F.col("low.ancestor") == F.col("high.node")
        )
        next_level = joined.selectExpr(
            "low.node",
            "high.ancestor",
            "low.depth + high.depth AS depth",
            "low.total + high.total AS total",
        )
        levels.append(tables.store(next_level, "ancestors"))
        previous_count = unresolved_count


def _format_paths(
    path_nodes: DataFrame, contents: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Join message ``contents`` to the path nodes, and render each path as a string with its loss mask."""
    role, text = (template.escape(text_or_empty(name)) for name in ("role", "text"))
    escaped_cols = {
        "head": F.concat(F.lit(template.turn_start), role, F.lit(template.role_end)),
        "body": text,
    }
    # Escape after repartitioning to avoid shuffling both the raw and the escaped text.
    turns = (
        path_nodes.join(contents, "node").repartition("path").withColumns(escaped_cols)
    )
    turn_window = Window.partitionBy("path").orderBy(
        F.desc("height"), *map(F.asc_nulls_last, ("role", "text"))
    )
    tail_length = F.length("body") + len(template.turn_end)
    end_offset = F.sum(F.length("head") + tail_length).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    span = F.struct(
        (end_offset - tail_length).cast("int").alias("start"),
        F.length("body").alias("length"),
    )
    turn = F.struct(
        end_offset.alias("reached"),
        F.concat("head", "body", F.lit(template.turn_end)).alias("text"),
        F.when(text_or_empty("role").isin(*template.loss_roles), span).alias("span"),
    )
    by_path = turns.select("path", "score", turn.alias("turn")).groupBy("path")
    return by_path.agg(
        F.max("score").alias("score"),
        F.sort_array(F.collect_list("turn")).alias("turns"),
    ).select(
        "path.*",
        "score",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_mask"),
    )
