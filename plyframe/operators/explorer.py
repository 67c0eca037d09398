"""Opening explorer: a pruned tree of the most played move sequences per bucket.

A node is a move sequence (a path); transpositions stay apart. The tree grows a few levels
at a time: only games that follow a kept line are counted for its next moves, siblings are
ranked by count, and those within the limit are kept. Counts are summed in every task
before they are exchanged, so the hot root moves never pile up in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plyframe.functions.openings import opening_variant, strip_ws
from plyframe.functions.rounding import ratio_half_up
from plyframe.operators.games import classify, label_openings
from plyframe.session import cut_lineage, written_table

BUCKET = ["time_control", "rating_bracket"]
NODE = [*BUCKET, "path"]


def _prefixes(moves: Column, max_depth: int) -> Column:
    """The first 1, 2, ... ``max_depth`` of ``moves``, an array of their names."""
    n = F.least(F.size(moves), F.lit(max_depth))
    return F.when(n >= 1, F.transform(F.sequence(F.lit(1), n), lambda k: F.slice(moves, 1, k))).otherwise(F.array())


def explorer_games(games: DataFrame) -> DataFrame:
    """Every game with its explorer bucket and the names of its moves; all time controls count."""
    g = label_openings(classify(games.select(
        "time_control_raw", "white_elo", "black_elo", "result_raw", "opening", F.col("moves.move").alias("moves"))))
    return g.select(F.lower("time_control").alias("time_control"),
                    F.col("explorer_bracket").alias("rating_bracket"),
                    "result_value", "family_explorer", "opening", "moves")


def _outcomes() -> list[Column]:
    return [F.count(F.lit(1)).alias("count"),
            F.count_if(F.col("result_value") == 1).alias("_w"),
            F.count_if(F.col("result_value") == 0).alias("_d"),
            F.count_if(F.col("result_value") == -1).alias("_b")]


def _with_rates(nodes: DataFrame, *more: str) -> DataFrame:
    return nodes.select(
        *NODE, (F.size("path") - 1).alias("depth"), F.element_at("path", -1).alias("move"), "count",
        ratio_half_up(F.col("_w"), F.col("count"), 3).alias("white_rate"),
        ratio_half_up(F.col("_d"), F.col("count"), 3).alias("draw_rate"),
        ratio_half_up(F.col("_b"), F.col("count"), 3).alias("black_rate"), *more)


def line_stats(games: DataFrame, max_depth: int = 8) -> DataFrame:
    """Count and outcome rates of every path of 1 to ``max_depth`` moves per bucket."""
    paths = explorer_games(games).select(
        *BUCKET, "result_value", F.explode(_prefixes(F.col("moves"), max_depth)).alias("path"))
    return _with_rates(paths.groupBy(*NODE).agg(*_outcomes()))


def rank_siblings(nodes: DataFrame) -> DataFrame:
    """Rank nodes among siblings (same bucket and parent) by count, then move."""
    parent = F.slice("path", 1, F.col("depth"))
    w = Window.partitionBy(*BUCKET, "_parent").orderBy(F.col("count").desc(), "move")
    return (nodes.withColumn("_parent", parent)
                 .withColumn("rank", F.row_number().over(w)).drop("_parent"))


def rank_limit(depth: Column, wide: int = 10, narrow: int = 3, wide_depths: int = 2) -> Column:
    return F.when(depth < wide_depths, wide).otherwise(narrow)


def top_moves(nodes: DataFrame, wide: int = 10, narrow: int = 3) -> DataFrame:
    """Ranked nodes within the per-depth limit, whether or not their ancestors pass."""
    ranked = rank_siblings(nodes)
    return ranked.where((F.col("rank") <= max(wide, narrow))
                        & (F.col("rank") <= rank_limit(F.col("depth"), wide, narrow)))


def with_kept_ancestors(nodes: DataFrame, keys: list[str], above: int = 0) -> DataFrame:
    """Nodes all of whose ancestors are in ``nodes`` too, whatever the depth of the tree.

    ``keys`` tell trees apart. Each node looks its ancestors up in one join, and stays if
    it found as many as its path is long. Ancestors of up to ``above`` moves are taken as kept.
    """
    held = nodes.select(*keys, F.col("path").alias("_ancestor"))
    deeper = F.size("path") > above + 1
    found = (nodes.where(deeper)
             .select(*keys, "path", F.explode(F.transform(
                 F.sequence(F.lit(above + 1), F.size("path") - 1), lambda k: F.slice("path", 1, k))).alias("_ancestor"))
             .join(held, [*keys, "_ancestor"], "left_semi")
             .groupBy(*keys, "path").agg(F.count(F.lit(1)).alias("_found"))
             .where(F.col("_found") == F.size("path") - 1 - above))
    return nodes.where(~deeper).unionByName(
        nodes.where(deeper).join(found, [*keys, "path"], "left_semi").select(*nodes.columns))


def in_page_order(tree: DataFrame) -> DataFrame:
    """Add ``order``: the ranks from the first move down to each node. Sorted by it, a node comes
    right before its children. ``tree`` must hold all ancestors of its nodes."""
    ranks = tree.select(*BUCKET, F.col("path").alias("_ancestor"), F.col("rank").alias("_rank"))
    order = (tree.select(*BUCKET, "path", F.explode(F.transform(
                 F.sequence(F.lit(1), F.size("path")), lambda k: F.slice("path", 1, k))).alias("_ancestor"))
             .join(ranks, [*BUCKET, "_ancestor"]).groupBy(*NODE)
             .agg(F.sort_array(F.collect_list(F.struct(F.size("_ancestor"), "_rank"))).alias("_ranks")))
    return tree.join(order, NODE).withColumn("order", F.col("_ranks._rank")).drop("_ranks")


def _grown(lines: DataFrame, max_depth: int, min_games: int, levels: int = 4) -> DataFrame:
    """The kept nodes, ``levels`` of the tree at a time, each time from the kept lines alone."""
    bands: list[DataFrame] = []
    for above in range(0, max_depth, levels):
        games = lines.where(F.size("moves") > above)
        if bands:
            ends = bands[-1].where(F.size("path") == above).select(*BUCKET, F.col("path").alias("_above"))
            games = (games.withColumn("_above", F.slice("moves", 1, above))
                     .join(ends, [*BUCKET, "_above"], "left_semi"))
        longer = F.filter(_prefixes(F.col("moves"), min(above + levels, max_depth)), lambda p: F.size(p) > above)
        nodes = games.select(*BUCKET, "result_value", F.explode(longer).alias("path")).groupBy(*NODE).agg(*_outcomes())
        nodes = nodes.withColumn("depth", F.size("path") - 1).withColumn("move", F.element_at("path", -1))
        passing = written_table(top_moves(nodes).where(F.col("count") >= min_games))
        kept = with_kept_ancestors(passing, BUCKET, above)
        bands.append(written_table(kept) if above + levels < max_depth else kept)
    return _with_rates(reduce(DataFrame.unionByName, bands), "rank")


def _first_moves(games: DataFrame, max_depth: int, *more: str) -> DataFrame:
    return written_table(explorer_games(games).select(
        *BUCKET, "result_value", F.slice("moves", 1, max_depth).alias("moves"), *more))


def opening_explorer(games: DataFrame, max_depth: int = 8, min_games: int = 0) -> DataFrame:
    """The explorer report: kept nodes with outcomes, rank, family name and variant.

    Names are the most frequent family and full opening name of a node's games (ties to the
    smallest, nulls ignored), counted for kept nodes alone.
    """
    lines = _first_moves(games, max_depth, "family_explorer", "opening")
    nodes = written_table(_grown(lines, max_depth, min_games))
    names = (lines.select(*BUCKET, "family_explorer", "opening",
                          F.explode(_prefixes(F.col("moves"), max_depth)).alias("path"))
             .join(nodes.select(*NODE), NODE, "left_semi").groupBy(*NODE)
             .agg(F.mode("family_explorer", deterministic=True).alias("name"),
                  F.mode("opening", deterministic=True).alias("_full")))
    return nodes.join(names, NODE).select(
        *NODE, "depth", "move", "count", "white_rate", "draw_rate", "black_rate", "rank", "name",
        F.coalesce(opening_variant(F.col("_full")), F.lit("")).alias("variant"))


def opening_tree(games: DataFrame, max_depth: int = 12, min_games: int = 20) -> DataFrame:
    """A deeper tree: up to ``max_depth`` moves, nodes of at least ``min_games`` games."""
    return _grown(_first_moves(games, max_depth), max_depth, min_games).select(
        *NODE, "depth", "move", "count", "white_rate", "draw_rate", "black_rate", "rank")


def tree_weights(tree: DataFrame, visible_share: float = 0.001) -> DataFrame:
    """Weight of each kept node: the counts of the leaves at or below it.

    A leaf is a kept node without kept children. Shares are relative to the
    summed weight of the bucket's first moves.
    """
    parents = tree.where(F.col("depth") >= 1).select(
        *BUCKET, F.slice("path", 1, F.col("depth")).alias("path")).distinct()
    leaves = tree.join(parents, NODE, "left_anti")
    up = leaves.select(*BUCKET, "count", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("path")), lambda k: F.slice("path", 1, k))).alias("path"))
    weights = up.groupBy(*NODE).agg(F.sum("count").alias("weight"))
    root = Window.partitionBy(*BUCKET)
    total = F.sum(F.when(F.size("path") == 1, F.col("weight"))).over(root)
    return (weights.withColumn("share", F.col("weight") / total)
                   .withColumn("visible", F.col("share") > visible_share)
                   .select(*NODE, "weight", "share", "visible"))


def outcome_shares(tree: DataFrame) -> DataFrame:
    """The three rounded rates of each node rescaled to sum to one (null when all zero)."""
    s = F.col("white_rate") + F.col("draw_rate") + F.col("black_rate")

    def share(c: str) -> Column:
        return F.when(s != 0, F.col(c) / s)

    return tree.select(*NODE, share("white_rate").alias("white_share"),
                       share("draw_rate").alias("draw_share"),
                       share("black_rate").alias("black_share"))


def opening_subtree(tree: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each catalog line and bucket: the deepest kept node on the line and the
    number of kept nodes under its first move."""
    tokens = catalog.select("name", F.split(strip_ws(F.col("line")), " ").alias("tokens"))
    prefixes = tokens.select("name", "tokens", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("tokens")), lambda k: F.slice("tokens", 1, k))).alias("path"))
    on_line = prefixes.join(tree.select(*NODE, "depth"), "path")
    focus = on_line.groupBy("name", *BUCKET).agg(
        F.max_by("path", "depth").alias("focus_path"),
        F.first("tokens").alias("tokens"),
        F.max("depth").alias("focus_depth"))
    firsts = tree.groupBy(*BUCKET, F.element_at("path", 1).alias("first")).agg(
        F.count(F.lit(1)).alias("subtree_nodes"))
    out = focus.withColumn("first", F.element_at("tokens", 1)).join(firsts, [*BUCKET, "first"])
    return out.select("name", *BUCKET, "focus_path", "focus_depth", "subtree_nodes",
                      (F.col("focus_path") == F.col("tokens")).alias("matched_all"))


def opening_repertoire(games: DataFrame, max_depth: int = 8, min_games: int = 15) -> DataFrame:
    """One recommended move wherever the player is to move, and the replies to expect.

    A line counts with ``min_games`` games or more. Where the side is to move, the move with the
    best score is recommended (ties: more games, then the smaller move); every reply is kept.
    """
    g = explorer_games(games).select(*BUCKET, "result_value", "moves")
    outcomes = [F.count(F.lit(1)).alias("count"), F.sum("result_value").alias("_balance")]
    lines = (g.select(*BUCKET, "result_value", F.explode(_prefixes(F.col("moves"), max_depth)).alias("path"))
             .groupBy(*NODE).agg(*outcomes).where(F.col("count") >= min_games))
    lines = cut_lineage(lines)
    roots = g.groupBy(*BUCKET).agg(F.count(F.lit(1)).alias("_games")).withColumn(
        "_parent", F.array().cast("array<string>"))
    parents = roots.unionByName(lines.select(*BUCKET, F.col("count").alias("_games"),
                                             F.col("path").alias("_parent")))
    parent = F.slice("path", 1, F.size("path") - 1)
    white_moved = F.size("path") % 2 == 1
    sides = F.array(F.struct(F.lit("white").alias("side"), white_moved.alias("own"), F.lit(1).alias("_sign")),
                    F.struct(F.lit("black").alias("side"), (~white_moved).alias("own"), F.lit(-1).alias("_sign")))
    choices = (lines.withColumn("_parent", parent).join(parents, [*BUCKET, "_parent"])
               .select("*", F.inline(sides))
               .withColumn("share", F.col("count") / F.col("_games"))
               .withColumn("score", (F.col("count") + F.col("_sign") * F.col("_balance")) / (F.col("count") * 2)))
    best = Window.partitionBy(*BUCKET, "side", "_parent").orderBy(
        F.col("score").desc(), F.col("count").desc(), F.element_at("path", -1))
    offered = choices.withColumn("_rank", F.row_number().over(best)).where(~F.col("own") | (F.col("_rank") == 1))
    columns = [*BUCKET, "side", "path", "own", "count", "share", "score"]
    return with_kept_ancestors(cut_lineage(offered.select(*columns)), [*BUCKET, "side"])
