"""Convert reply trees to formatted conversations using only joins and built-in functions."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.chat_template import apply_chat_template
from tillhouse.llm.corpus import sanitize_text
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.sequences import get_min_block_rows, get_max_blocks
from tillhouse.session import materialize


def format_reply_trees(messages: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Format the top ``max_branches`` root-to-leaf paths of each tree, one conversation per path.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``. See
    :func:`select_top_paths` and :func:`format_paths`.
    """
    return format_paths(select_top_paths(messages, max_branches), messages)


def format_transcripts(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, treating each row as a reply to the previous one.

    Every row is a turn, including duplicates. A null ``turn`` sorts first; ties are broken by role, then by text hash.
    """
    role = sanitize_text("role")
    message_id = F.xxhash64("turn", role, sanitize_text()).alias("message_id")
    messages = turns.select("conv_id", "turn", role.alias("role"), "text", message_id)
    previous_id = F.lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "message_id")
    )
    edges = (
        messages.drop("text")
        .distinct()
        .withColumns({"parent_id": previous_id, "score": F.lit(0.0)})
    )
    return format_paths(select_top_paths(edges), messages)


def select_top_paths(edges: DataFrame, max_branches: int | None = 1) -> DataFrame:
    """Return the ``message_id`` at each ``position`` of the top ``max_branches`` paths per ``conv_id`` (all if None).

    ``branch`` ranks paths from 1 by descending ``score``, the mean of their non-null message scores, with nulls last.
    Ties are broken by longer path, then by smaller leaf id.

    Ancestors are resolved by pointer doubling, so a depth of ``d`` takes ``log d`` self-joins. The joins shuffle ids
    rather than texts, and only the selected paths are expanded, by reusing the jump tables from their leaves.

    A message with a null or missing parent is a root. Messages in or below a cycle are excluded. A null ``conv_id`` is
    an ordinary key, and a null ``message_id`` can't be a parent. Rows that share both ids are merged into one message
    with the minimum parent id and the maximum score.
    """
    by_message = edges.groupBy(_make_node_key("message_id").alias("node"))
    parent = F.min(F.when(F.col("parent_id").isNotNull(), _make_node_key("parent_id")))
    nodes = materialize(
        by_message.agg(
            parent.alias("above"), F.max("score").cast("double").alias("total")
        ),
        "messages",
    )
    rooted_nodes, jump_tables = _build_ancestor_tables(nodes)

    leaves = rooted_nodes.join(
        nodes.selectExpr("above AS node").distinct(), "node", "left_anti"
    )
    leaves = leaves.select(
        "node", "steps", F.try_divide("total", "scored").alias("score")
    )
    window = Window.partitionBy("node.conv_id").orderBy(
        F.desc_nulls_last("score"), F.desc("steps"), "node.message_id"
    )
    ranked = leaves.select(
        F.row_number().over(window).alias("branch"),
        "score",
        "node",
        F.expr("steps - 1 position"),
    )
    if max_branches is not None:
        ranked = ranked.filter(F.col("branch") <= max_branches)
    paths = _expand_ancestors(materialize(ranked, "leaves"), jump_tables)
    return paths.select(
        "node.conv_id", "branch", "score", "position", "node.message_id"
    )


def format_paths(paths: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per path with its ``conv_id``, ``branch``, ``score``, formatted ``text`` and ``loss_mask``.

    A null role or text is treated as empty. Multiple rows for a message become separate turns, sorted by role and text.

    Texts are normally shuffled once, by tree, then matched to paths and collected in the same task. Trees too large
    for one task are joined to their paths by message, and only the selected texts are then grouped by path.
    """
    contents = messages.select(
        "conv_id",
        "message_id",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    positions = materialize(
        paths.selectExpr("conv_id", "message_id", "(branch, score, position) AS place"),
        "places",
    )
    large_trees = _find_large_trees(
        contents.select("conv_id").union(positions.select("conv_id"))
    )

    def filter_by_tree_size(how: str) -> list[DataFrame]:
        return [
            null_safe_join(df, F.broadcast(large_trees), ["conv_id"], how)
            for df in (positions, contents)
        ]

    if large_trees.isEmpty():
        conversations = _collect_turns(_attach_texts_by_tree(positions, contents))
    else:
        large_tree_turns = null_safe_join(
            *filter_by_tree_size("left_semi"), ["conv_id", "message_id"]
        )
        conversations = _collect_turns(
            _attach_texts_by_tree(*filter_by_tree_size("left_anti"))
        ).union(_collect_turns(large_tree_turns))
    return conversations.select(
        "conv_id",
        "branch",
        "score",
        F.inline(F.array(apply_chat_template(F.col("turns")))),
    )


def _find_large_trees(df: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of trees above the per-block row threshold. There are fewer such trees than blocks."""
    spark = df.sparkSession
    max_rows = max(get_min_block_rows(spark), df.count() / get_max_blocks(spark))
    return materialize(
        df.groupBy("conv_id").count().filter(F.col("count") > max_rows).drop("count"),
        "large-trees",
    )


def _attach_texts_by_tree(positions: DataFrame, contents: DataFrame) -> DataFrame:
    """Match texts to their path positions, partitioned by tree. A join would force partitioning by both ids."""
    combined = contents.unionByName(positions, allowMissingColumns=True).repartition(
        "conv_id"
    )
    matched = combined.withColumn(
        "places",
        F.collect_list("place").over(Window.partitionBy("conv_id", "message_id")),
    )
    return matched.filter("text IS NOT NULL").withColumn("place", F.explode("places"))


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("place.position", "role", "text"))
    )
    return turns.groupBy("conv_id", "place.branch", "place.score").agg(
        sorted_turns.alias("turns")
    )


def _expand_ancestors(leaves: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into one row per node on its path, starting from the longest jump that the path needs.

    This keeps the joins against the smaller jump tables small, and no jump table has to fit in memory.
    """
    paths = leaves.limit(0)
    for power, jumps in reversed(list(enumerate(jump_tables))):
        paths = paths.union(leaves.filter(F.shiftright("position", power) == 1)).join(
            jumps.hint("merge"), "node", "left"
        )
        stack_expr = f"stack(2, node, position, above, position - {2**power}) AS (node, position)"
        paths = paths.selectExpr("branch", "score", stack_expr).filter("position >= 0")
    return paths.union(leaves.filter("position = 0"))


def _make_node_key(id_col: str) -> Column:
    """Build a message's join key. A struct key matches even when one of its fields is null."""
    return F.struct("conv_id", F.col(id_col).alias("message_id"))


def _build_ancestor_tables(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the messages that reach a root, with their path sums, and an ancestor jump table per power of two.

    A row covers ``steps`` messages, from its node up to but excluding ``above``, which is null once it covers the root.
    """
    known_nodes = nodes.selectExpr("node AS above", "true AS is_known")
    level = nodes.join(known_nodes, "above", "left").selectExpr(
        "node",
        "IF(is_known, above, NULL) AS above",
        "1L AS steps",
        "coalesce(total, 0D) AS total",
        "CAST(total IS NOT NULL AS LONG) AS scored",
    )
    resolved_by_level, jump_tables = [], []
    while True:
        level = materialize(level, "ancestors")
        unresolved = level.filter("above IS NOT NULL")
        resolved_by_level.append(level.filter("above IS NULL"))
        rooted_nodes = reduce(DataFrame.union, resolved_by_level)
        level_count, unresolved_count = level.agg(
            F.count("*"), F.count("above")
        ).first()
        # Depths are contiguous, so if no node reached a root in this iteration, the rest are in or below cycles.
        if unresolved_count in (0, level_count):
            return rooted_nodes, jump_tables
        jump_tables.append(unresolved.select("node", "above"))
        ancestors = rooted_nodes.union(unresolved).selectExpr(
            "node AS above", "struct(*) AS upper"
        )
        sum_exprs = [
            f"{name} + upper.{name} AS {name}" for name in ("steps", "total", "scored")
        ]
        level = unresolved.join(ancestors, "above").selectExpr(
            "node", "upper.above", *sum_exprs
        )
