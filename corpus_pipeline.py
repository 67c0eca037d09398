"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the one before it kept and returns documents of the
same columns; the last returns the pieces of the packed windows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm.decontamination import contaminated_words
from plyframe.llm.language_id import UNDETERMINED, identify_language, language_samples
from plyframe.llm.near_duplicates import near_duplicates
from plyframe.llm.packing import pack_documents
from plyframe.llm.repeated_passages import without_repeats
from plyframe.llm.tables import read_columns, tokenizer_file, written
from plyframe.sources.tables import read_table

#: Phrases per letter from which a text is in none of the known languages.
FOREIGN = 0.8
#: Bytes of rows that pass to Python at once.
BATCH_BYTES = 4 << 20


def _in_bounds(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage that holds little in memory and leaves no shuffle files to the next.

    Whole texts pass to Python a few megabytes at a time, whatever their length, and what was shuffled
    for a table is deleted once it is written. The session keeps both settings, as what a stage
    returns is computed later.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", True)
        return stage(spark, docs, sf_dir)
    return run


def _set_aside(docs: DataFrame) -> DataFrame:
    """Ids and texts, with all other columns in ``document``, where no operator's own columns meet them."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
                       .alias("document"))


def _restored(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, ``changed`` ones with their new values."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")} | changed
    return found.select(*[own.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


@_in_bounds
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and those that no known language explains."""
    found = identify_language(_set_aside(docs), language_samples(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("phrase_rate") < FOREIGN)
    return _restored(found.where(known), docs)


@_in_bounds
def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each class of near-duplicates, of those with the smallest id.

    Rows are told apart by a number of their own, as ids may be null or repeated.
    """
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()))
    classes = near_duplicates(rows.select("_row", "text"), key="_row").select("_row", "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = written(classes.join(rows.select("_row", "doc_id"), "_row").groupBy("class_id").agg(first.alias("first"))
                   .select("first._row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


@_in_bounds
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds; documents of nothing else go."""
    found = without_repeats(_set_aside(docs)).where("n_removed = 0 or kept <> ''")
    return _restored(found, docs, text=F.col("kept"), n_chars=F.length("kept").cast("long"))


@_in_bounds
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark, or nearly one."""
    benchmark = read_columns(spark, sf_dir, "benchmark", "item_id", "text")
    found = contaminated_words(_set_aside(docs), benchmark)
    return _restored(found.where((F.size("hits") == 0) & (F.size("near_items") == 0)), docs)


@_in_bounds
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into windows of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
