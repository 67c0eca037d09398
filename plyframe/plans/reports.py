"""Report documents: the nested payloads the web page reads, and running reports by name.

Each report is first built as a flat table (see the operators), then folded
into one JSON payload per (time control, rating bracket). A bucket is the
unit the page loads, so no step gathers a whole report into one row or task.

Payload shapes (triplet orders differ by report, as the page expects):

* popularity: ``[{name, popularity, color, count, win_rate: [draw, white, black]}]``
  sorted by rank;
* heatmap: ``{opening: {samples, heatmap[y][x]: [rate, white, black],
  cell_samples[y][x]: [n, white, black]}}``, every bracket of a time control
  present (``{}`` when it has no sample);
* explorer: ``[{move, name, variant, count, stats: [white, draw, black], children?}]``,
  siblings by rank, leaves without ``children``.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plyframe.functions.classes import BRACKETS, TOP_BRACKET
from plyframe.operators import explorer as X
from plyframe.operators import heatmap as H
from plyframe.operators import popularity as POP
from plyframe.operators.stats import source_label
from plyframe.session import cut_lineage

BUCKET = ["time_control", "rating_bracket"]
_KEEP_NULLS = {"ignoreNullFields": "false"}


def popularity_documents(popularity: DataFrame, min_games: int = 0) -> DataFrame:
    """One payload per bucket from the flat popularity table (rows ranked)."""
    rows = popularity.where(F.col("count") >= min_games).select(
        *BUCKET, F.struct(
            F.col("rank"),
            F.struct("name", "popularity", "color", "count",
                     F.array("draw_rate", "white_rate", "black_rate").alias("win_rate"))
            .alias("o")).alias("r"))
    per = rows.groupBy(*BUCKET).agg(F.sort_array(F.collect_list("r")).alias("rs"))
    return per.select(F.lit("popularity").alias("report"), *BUCKET,
                      F.to_json(F.transform("rs", lambda r: r["o"]), _KEEP_NULLS)
                      .alias("payload"))


def _grid(cells: Column, value: Callable[[Column], Column]) -> Column:
    """``grid[y][x]`` from 100 cell structs sorted by (y, x)."""
    return F.transform(F.sequence(F.lit(0), F.lit(9)), lambda y: F.transform(
        F.filter(cells, lambda c: c["y"] == y), value))


def heatmap_documents(grid: DataFrame, kept: DataFrame | None = None) -> DataFrame:
    """One payload per bucket from the dense heatmap table (100 rows per heatmap).

    ``kept`` optionally limits the heatmaps to those of ``top_heatmaps``, in order of their rank.
    Every time control lists all five brackets; a bracket without samples
    gets ``{}``.
    """
    grid = (grid.withColumn("rank", F.lit(0)) if kept is None else
            grid.join(kept.select(*BUCKET, "opening", "rank"), [*BUCKET, "opening"]))
    cells = grid.select(*BUCKET, "rank", "opening", "samples", F.struct(
        "y", "x", F.array("rate", "rate_white", "rate_black").alias("rates"),
        F.array("n", "n_white", "n_black").alias("counts")).alias("c"))
    per_map = cells.groupBy(*BUCKET, "rank", "opening").agg(
        F.max("samples").alias("samples"), F.sort_array(F.collect_list("c")).alias("cs"))
    maps = per_map.select(*BUCKET, "rank", "opening", F.struct(
        "samples",
        _grid(F.col("cs"), lambda c: c["rates"]).alias("heatmap"),
        _grid(F.col("cs"), lambda c: c["counts"]).alias("cell_samples")).alias("m"))
    per_bucket = maps.groupBy(*BUCKET).agg(
        F.sort_array(F.collect_list(F.struct("rank", "opening", "m"))).alias("ms"))
    per_bucket = per_bucket.select(*BUCKET, F.to_json(F.map_from_entries(F.transform(
        "ms", lambda m: F.struct(m["opening"], m["m"])))).alias("payload"))
    # each time control lists all five brackets; its (at most five) payloads are
    # gathered once and spread back over the brackets, so the grid is read once
    per_tc = per_bucket.groupBy("time_control").agg(F.map_from_entries(
        F.collect_list(F.struct("rating_bracket", "payload"))).alias("by_bracket"))
    brackets = F.array(*[F.lit(b) for b, _ in BRACKETS], F.lit(TOP_BRACKET))
    every = per_tc.select("time_control", "by_bracket",
                          F.explode(brackets).alias("rating_bracket"))
    return every.select(
        F.lit("heatmap").alias("report"), *BUCKET,
        F.coalesce(F.try_element_at("by_bracket", F.col("rating_bracket")), F.lit("{}"))
        .alias("payload"))


def explorer_documents(tree: DataFrame) -> DataFrame:
    """One payload per bucket from the kept explorer nodes, in one pass over them in page order.

    A node's text ends with what leads to the next one: it opens its list of children or
    closes the lists that end with it. The tree's width is limited at every depth, so a
    bucket's nodes fit in one row however many games there are.
    """
    nodes = X.in_page_order(cut_lineage(tree))
    plain = F.to_json(F.struct("move", "name", "variant", "count",
                               F.array("white_rate", "draw_rate", "black_rate").alias("stats")), _KEEP_NULLS)
    page = Window.partitionBy(*BUCKET).orderBy("order")
    nodes = nodes.select(*BUCKET, "order", "depth", plain.alias("plain"), F.lead("depth").over(page).alias("next"))
    closed = F.concat(F.lit("}"), F.repeat(F.lit("]}"), F.col("depth") - F.coalesce("next", F.lit(0))),
                      F.when(F.col("next").isNull(), "").otherwise(","))
    leads_on = F.when(F.col("next") > F.col("depth"), ',"children":[').otherwise(closed)
    text = F.concat(F.expr("substring(plain, 1, length(plain) - 1)"), leads_on)
    per_bucket = nodes.select(*BUCKET, F.struct("order", text.alias("text")).alias("node")).groupBy(*BUCKET).agg(
        F.sort_array(F.collect_list("node")).alias("nodes"))
    return per_bucket.select(F.lit("explorer").alias("report"), *BUCKET, F.concat(
        F.lit("["), F.array_join("nodes.text", ""), F.lit("]")).alias("payload"))


def report_documents(games: DataFrame, families: DataFrame) -> DataFrame:
    """Payloads of the three reports with their default options, one row per bucket."""
    return (popularity_documents(POP.opening_popularity(games, families))
            .unionByName(heatmap_documents(H.accuracy_heatmap(games, families)))
            .unionByName(explorer_documents(X.opening_explorer(games))))


def popularity_report(games: DataFrame, families: DataFrame, min_games: int = 0, top: int | None = None,
                      group_unlisted: bool = False, other_label: str = "Other") -> DataFrame:
    """Documents of the popularity report: openings of ``min_games`` or more, the ``top`` of each bucket."""
    rows = POP.opening_popularity(games, families, group_unlisted, other_label)
    if top is not None:
        rows = POP.top_openings(rows, top, min_games)
    return popularity_documents(rows, min_games)


def heatmap_report(games: DataFrame, families: DataFrame, min_samples: int = 1, top: int | None = None,
                   **options) -> DataFrame:
    """Documents of the heatmap report: ``All`` and the ``top`` openings of ``min_samples`` or more.

    ``options`` are those of :func:`plyframe.operators.heatmap.heatmap_cells`.
    """
    if top is None and min_samples <= 1:
        return heatmap_documents(H.accuracy_heatmap(games, families, **options))
    cells = cut_lineage(H.heatmap_cells(games, families, **options))
    kept = H.top_heatmaps(cells, (1 << 31) - 1 if top is None else top, min_samples)
    return heatmap_documents(H.heatmap_grid(cells), kept)


def explorer_report(games: DataFrame, families: DataFrame, max_depth: int = 8, min_games: int = 0) -> DataFrame:
    """Documents of the explorer report: lines of up to ``max_depth`` moves and ``min_games`` or more."""
    return explorer_documents(X.opening_explorer(games, max_depth, min_games))


# Reports runnable by name: each builds its per-bucket documents from the games
# table, the opening families and its options.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    "popularity": popularity_report,
    "heatmap": heatmap_report,
    "explorer": explorer_report,
}


# What published documents call them.
TITLES = {"popularity": "opening_popularity", "heatmap": "opening_accuracy_heatmap", "explorer": "opening_explorer"}


def _checked(names: Iterable[str]) -> None:
    unknown = [n for n in names if n not in REPORTS]
    if unknown:
        raise KeyError(f"unknown reports: {unknown}; known: {sorted(REPORTS)}")


def run_reports(spark: SparkSession, games: DataFrame, families: DataFrame,
                names: Sequence[str], out_dir: str) -> dict[str, str]:
    """Build each named report and export it under ``<out_dir>/<name>``.

    An unknown name fails before any report is built. Each report is written
    as JSON Lines, one enveloped record per bucket:
    ``{builder, created_at_unix, time_control, rating_bracket, payload}``,
    where ``payload`` is the bucket's nested document. Returns the folder of
    each report.
    """
    _checked(names)
    created = int(time.time())
    written = {}
    for name in names:
        docs = REPORTS[name](games, families)
        head = F.to_json(F.struct(
            F.lit(name).alias("builder"), F.lit(created).cast("long").alias("created_at_unix"),
            *BUCKET))
        line = F.concat(F.expr("substring(_head, 1, length(_head) - 1)"),
                        F.lit(',"payload":'), F.col("payload"), F.lit("}"))
        path = f"{out_dir.rstrip('/')}/{name}"
        (docs.withColumn("_head", head).select(line.alias("value"))
             .write.mode("overwrite").option("compression", "gzip").text(path))
        written[name] = path
    return written


def read_reports(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """Read exported reports back: ``builder, created_at_unix, time_control,
    rating_bracket, payload`` (the payload as JSON text)."""
    schema = ("builder string, created_at_unix bigint, time_control string, "
              "rating_bracket string, payload variant")
    out = None
    for path in folders.values():
        df = spark.read.schema(schema).json(path).withColumn("payload", F.to_json("payload"))
        out = df if out is None else out.unionByName(df)
    return out


def publish_reports(games: DataFrame, families: DataFrame, reports: Mapping[str, Mapping[str, object]],
                    out_dir: str) -> dict[str, str]:
    """Build each named report with its own options and write it as one JSON document.

    A document is ``{builder, created_at_unix, payload: {time control: {rating bracket: ...}}}``. It
    is written by several tasks, as a folder of text files that give the document when read
    in the order of their names. The folder is ``<out_dir>/<title>/<label>_<title>_<time>.json``;
    the label is the archive that all games come from, or ``all``. Returns each report's folder.
    An unknown name fails before any report is built.
    """
    _checked(reports)
    label = source_label(games).first()["label"]
    created = int(time.time())
    return {name: write_document(REPORTS[name](games, families, **options), TITLES[name], created,
                                 f"{out_dir.rstrip('/')}/{TITLES[name]}/{label}_{TITLES[name]}_{created}.json")
            for name, options in reports.items()}


def write_document(documents: DataFrame, name: str, created: int, path: str) -> str:
    """Write per-bucket documents as the lines of one JSON document, one line per bucket."""
    documents = cut_lineage(documents)
    buckets = sorted(map(tuple, documents.select(*BUCKET).collect()))  # a few classes with a few brackets each
    frame, places = [f'{{"builder": {json.dumps(name)}, "created_at_unix": {created}, "payload": {{'], []
    controls = [[*held] for _, held in groupby(buckets, key=lambda b: b[0])]
    for held in controls:
        frame.append(f"{json.dumps(held[0][0])}: {{")
        for bucket in held:
            places.append((*bucket, len(frame), "" if bucket is held[-1] else ","))
            frame.append(None)
        frame.append("}" if held is controls[-1] else "},")
    frame.append("}}")
    spark = documents.sparkSession
    fixed = spark.createDataFrame([(i, t) for i, t in enumerate(frame) if t is not None], "place int, value string")
    if not places:
        lines = fixed
    else:
        spots = spark.createDataFrame(places, "time_control string, rating_bracket string, place int, comma string")
        lines = documents.join(F.broadcast(spots), BUCKET).select("place", F.concat(
            F.lit('"'), "rating_bracket", F.lit('": '), "payload", "comma").alias("value")).unionByName(fixed)
    lines.orderBy("place").select("value").write.text(path)
    return path


def read_document(spark: SparkSession, path: str) -> DataFrame:
    """The buckets of a document that :func:`publish_reports` wrote: ``time_control, rating_bracket, payload``."""
    lines = spark.read.text(path).select("value", F.struct(
        F.col("_metadata.file_name").alias("file"),
        (F.col("_metadata.file_block_start") + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)).alias("line")
    ).alias("place"))
    lines = cut_lineage(lines)
    control = F.regexp_extract(F.substring("value", 1, 100), r'^"([^"]*)": \{$', 1)
    opened = F.last(F.when(control != "", control), ignorenulls=True).over(Window.orderBy("place"))
    controls = lines.select("place", opened.alias("time_control"))  # a line for each bucket, without its payload
    bucket = r'(?s)^"([^"]*)": ([\[{].*[\]}]),?$'
    return (lines.where(F.col("value").rlike(r'^"[^"]*": (\[|\{.)')).join(controls, "place")
            .select("time_control", F.regexp_extract("value", bucket, 1).alias("rating_bracket"),
                    F.regexp_extract("value", bucket, 2).alias("payload")))


def popularity_entries(buckets: DataFrame) -> DataFrame:
    """``entry, color, position, count, rates`` of every opening in a popularity document."""
    item = "array<struct<name:string,color:string,count:bigint,win_rate:array<double>>>"
    return (buckets.select(*BUCKET, F.posexplode(F.from_json("payload", item)).alias("at", "o"))
            .select(*BUCKET, F.array("o.name").alias("entry"), "o.color", (F.col("at") + 1).alias("position"),
                    "o.count", F.col("o.win_rate").alias("rates")))


def heatmap_entries(buckets: DataFrame) -> DataFrame:
    """The same of every opening in a heatmap document; ``rates`` are those of the 100 cells, row by row."""
    item = "map<string,struct<samples:bigint,heatmap:array<array<array<double>>>>>"
    listed = buckets.select(*BUCKET, F.posexplode(F.from_json("payload", item)).alias("position", "name", "o"))
    return listed.select(*BUCKET, F.array("name").alias("entry"), F.lit("").alias("color"), "position",
                         F.col("o.samples").alias("count"),
                         F.transform(F.flatten("o.heatmap"), lambda cell: cell[0]).alias("rates"))


def explorer_entries(buckets: DataFrame, max_depth: int = 8) -> DataFrame:
    """The same of every line in an explorer document of up to ``max_depth`` moves."""
    node = "struct<move:string,count:bigint,stats:array<double>>"
    for _ in range(max_depth - 1):
        node = f"struct<move:string,count:bigint,stats:array<double>,children:array<{node}>>"
    level = buckets.select(*BUCKET, F.array().cast("array<string>").alias("above"),
                           F.from_json("payload", f"array<{node}>").alias("nodes"))
    found = []
    for depth in range(max_depth):
        nodes = level.select(*BUCKET, "above", F.posexplode("nodes").alias("at", "o"))
        path = F.concat("above", F.array("o.move"))
        found.append(nodes.select(*BUCKET, path.alias("entry"), F.lit("").alias("color"),
                                  (F.col("at") + 1).alias("position"), "o.count", F.col("o.stats").alias("rates")))
        if depth < max_depth - 1:
            level = nodes.select(*BUCKET, path.alias("above"), F.col("o.children").alias("nodes"))
    return reduce(DataFrame.unionByName, found)
