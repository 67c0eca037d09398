"""Finding benchmark passages in training documents with a positional inverted index.

A benchmark item is searched for as its windows of ``window`` consecutive words. Of
each window only the rarest words of the corpus are looked up, in an index of where
every such word stands in which document. Shifted back by the word's place in the
window, its postings say where the window would begin; where the lists of its looked-up
words nearly agree, the window is a candidate, and the document's words decide whether it
stands there word for word, or with a word changed, added or left out.

Everything is DataFrame work. The index holds postings of the looked-up words alone.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plyframe.llm.tables import read_columns, written

#: Words of each window that are looked up.
LOOKED_UP = 3
#: Words by which a word may be out of its place in a passage that is nearly the benchmark's.
SLACK = 2

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, window: int = 10, key: str = "item_id",
                      text: str = "text") -> DataFrame:
    """Distinct windows (id, words, items). An item shorter than a window is one window."""
    items = benchmark.select(F.col(key).cast("string").alias("item"), words_of(text).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    windows = (items.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
               .groupBy(F.slice("words", F.col("at") + 1, window).alias("words"))
               .agg(F.collect_set("item").alias("items")))
    return windows.select(F.monotonically_increasing_id().alias("id"), "words", "items")


def rarest_terms(docs: DataFrame, windows: DataFrame, looked_up: int = LOOKED_UP, whole: int = 10) -> DataFrame:
    """(term, id, offset, bit, least): the rarest words of each window that can occur at all.

    ``docs`` has the columns ``key`` and ``words``. ``least`` is how many of them must be found.
    One word of a window of ``whole`` words may differ, so one looked-up word may be absent; if
    that is a word that no document holds, the others must all be found. Shorter windows say too
    little with a word changed, and windows with more unknown words are left out.
    """
    terms = windows.select("id", F.size("words").alias("size"), F.posexplode("words").alias("offset", "term"))
    vocabulary = written(terms.select("term").distinct())
    counts = docs.select(F.explode("words").alias("term")).join(vocabulary, "term").groupBy("term").count()
    window = Window.partitionBy("id")
    spare = F.when(F.col("size") >= whole, 1).otherwise(0) - F.col("missing")
    return (terms.join(counts, "term", "left")
            .withColumn("missing", F.sum(F.col("count").isNull().cast("int")).over(window))
            .withColumn("spare", spare).where("spare >= 0 and count is not null")
            .withColumn("rank", F.row_number().over(window.orderBy("count", "term", "offset")))
            .where(F.col("rank") <= looked_up)
            .withColumn("least", F.greatest(F.count("*").over(window) - F.col("spare"), F.lit(1)).cast("int"))
            .select("term", "id", "offset", F.pow(F.lit(2), F.col("rank") - 1).cast("int").alias("bit"), "least"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, key, position) of the given terms in all documents."""
    return (docs.select("key", F.posexplode("words").alias("position", "term"))
            .join(written(terms.select("term").distinct()), "term"))


def proximity_matches(index: DataFrame, terms: DataFrame, slack: int = SLACK) -> DataFrame:
    """(key, id, start) where enough of a window's looked-up words stand at most ``slack`` words out of place.

    These are passages of the benchmark, and those with words changed, put in, left out or
    swapped. ``start`` is the place at which the window would begin by one of its words.
    """
    near = (Window.partitionBy("key", "id").orderBy("start").rangeBetween(0, slack))
    return (index.join(terms, "term")
            .select("key", "id", (F.col("position") - F.col("offset")).cast("long").alias("start"), "bit", "least")
            .withColumn("bits", F.bit_or("bit").over(near))
            .where(F.bit_count("bits") >= F.col("least")).select("key", "id", "start").distinct())


def _nearly(words: Column, start: Column, phrase: Column, slack: int = SLACK) -> Column:
    """Whether all but one of the phrase's words stand in ``words``, at most ``slack`` out of place."""
    def absent(word: Column, i: Column) -> Column:
        return ~F.array_contains(F.slice(words, F.greatest(start + i - slack + 1, F.lit(1)), 2 * slack + 1), word)

    return F.size(F.filter(phrase, absent)) <= 1


def contaminated_words(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id",
                       text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with ``words``, ``hits`` (positions inside a benchmark window), ``items`` and ``near_items``.

    ``items`` holds the ids, as strings, of the items with an occurring window; ``near_items`` those
    of other items with a whole window that occurs but for a word changed, added or left out. A null text has
    no words; an item without words or a window without an id matches nothing by itself. Repeated
    rows are each given their own result.
    """
    rows = docs.select(F.col(key).alias("key"), words_of(text).alias("words"))
    windows = written(benchmark_windows(benchmark, window, item_key, item_text))
    terms = written(rarest_terms(rows, windows, whole=window))
    index = written(positional_index(rows, terms))
    found = (proximity_matches(index, terms).join(windows.withColumnRenamed("words", "phrase"), "id")
             .groupBy("key").agg(F.collect_list(F.struct(F.col("start").cast("int").alias("start"), "phrase", "items")).alias("_candidates")))

    def held(words: Column) -> Column:
        return F.filter("_candidates", lambda c: (c["start"] >= 0) & (
            F.slice(words, F.greatest(c["start"], F.lit(0)) + 1, F.size(c["phrase"])) == c["phrase"]))

    def near(words: Column) -> Column:
        return F.filter("_candidates", lambda c: (F.size(c["phrase"]) >= window)
                        & _nearly(words, c["start"], c["phrase"]))

    # An array of one element binds the words to a variable, so a text is split once, not once per candidate.
    checked = F.transform(F.array(words_of(text)), lambda w: F.struct(
        w.alias("words"), held(w).alias("held"), near(w)["items"].alias("near")))[0]
    covered = F.transform("_checked.held", lambda c: F.sequence(c["start"], c["start"] + F.size(c["phrase"]) - 1))
    empty = F.array().cast("array<int>")
    return (docs.withColumn("_key", F.col(key))
            .join(found.withColumnRenamed("key", "_found"), F.col("_key").eqNullSafe(F.col("_found")), "left")
            .withColumn("_checked", checked).withColumn("words", F.col("_checked.words"))
            .withColumn("hits", F.coalesce(F.array_distinct(F.flatten(covered)), empty))
            .withColumn("items", F.coalesce(F.array_distinct(F.flatten("_checked.held.items")),
                                            F.array().cast("array<string>")))
            .withColumn("near_items", F.coalesce(F.array_except(F.flatten("_checked.near"), "items"),
                                                 F.array().cast("array<string>")))
            .drop("_key", "_found", "_checked", "_candidates"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text")
    benchmark = read_columns(spark, sf_dir, "benchmark", "item_id", "text")
    found = contaminated_words(docs, benchmark)
    return found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
