"""Every text job and pipeline stage on tables with nulls, repeated rows, odd texts and clashing columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plyframe.llm import (binary_search, decontamination, language_id, license_scan, main_text,
                          near_duplicates, packing, phrases, quality, repeated_passages, text_encoding, token_counts)

ONE_ROW_PER_DOCUMENT = [
    quality.document_quality, near_duplicates.document_duplicates, language_id.document_languages,
    license_scan.document_licenses, repeated_passages.document_repeats, token_counts.document_token_counts,
    decontamination.document_contamination, text_encoding.document_encodings]
OTHERS = [phrases.document_phrases, binary_search.embedding_neighbours, packing.packed_documents, main_text.page_texts,
          corpus_pipeline.run]

#: Names that the jobs use or return themselves.
CLASHING = ("class_id kept words hits items n_removed lang_pred score held_out key length start offset tokens "
            "ids sequence_id n_links hash hashes n word labels starts shares phrase_rate part n_words label "
            "features quality source u v row size").split()
PASSAGE = "in old trees seven green birds sing over the quick brown fox and the lazy dog while it rains"


def tables():
    """Small tables made up for these tests, by name, with their schemas."""
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(PASSAGE.split(), k=60)), ("en", "fr")[i % 2]) for i in range(20)]
    docs += [(40, PASSAGE, "en"), (41, PASSAGE, None), (41, PASSAGE, None), (None, PASSAGE, "en"),
             (42, None, None), (43, "", "en"), (44, " .,", "fr"), (46, "x" * 100_000, "en"),
             (47, "the oxen " * 20_000, "en"), (None, None, None), (48, "Ω😀 \0 a", "en")]
    page = "<p>hi"
    return {
        "documents": (docs, "doc_id long, text string, lang string"),
        "benchmark": ([(1, PASSAGE), (2, None), (3, ""), (None, "the oxen")], "item_id long, text string"),
        "labels": ([(i, i % 2) for i in range(20)] + [(None, 1), (3, None)], "doc_id long, quality int"),
        "embeddings": ([(i, [i % 3 - 1.0, -2.0, 1.0]) for i in range(150)] + [(None, [1.0]), (200, None)],
                       "vec_id long, embedding array<float>"),
        "pages": ([(1, None, None), (None, "http://a/b", page), (2, "http://a/b", page), (2, "http://a/b", page)],
                  "page_id long, url string, html string"),
    }


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """The tables as they are, with further columns, and empty."""
    root = tmp_path_factory.mktemp("tables")
    for name, (rows, schema) in tables().items():
        df = spark.createDataFrame(rows, schema).coalesce(1)
        more = df.select("*", *[F.lit(None if i % 2 else c).cast("string").alias(c) for i, c in enumerate(CLASHING)
                                if c not in df.columns])
        if name == "documents":
            df, more = (d.withColumn("n_chars", F.length("text").cast("long")) for d in (df, more))
        for kind, table in (("plain", df), ("more", more), ("empty", more.limit(0))):
            table.write.parquet(f"{root}/{kind}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("job", ONE_ROW_PER_DOCUMENT + OTHERS, ids=lambda job: job.__module__ + job.__name__)
def test_odd_rows_further_columns_and_empty_tables(spark, folders, job):
    found = rows(job(spark, f"{folders}/plain"))
    assert found == rows(job(spark, f"{folders}/more")) or job in (packing.packed_documents, corpus_pipeline.run)
    assert job(spark, f"{folders}/empty").count() == 0
    if job in ONE_ROW_PER_DOCUMENT:
        assert len(found) == len(tables()["documents"][0])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_documents_unchanged_in_layout(spark, folders, name, stage):
    docs = spark.read.parquet(f"{folders}/more/documents.parquet")
    kept = stage(spark, docs, f"{folders}/more")
    assert kept.dtypes == docs.dtypes
    ids = {r["doc_id"] for r in kept.select("doc_id").collect()}
    expected = {  # ids that each stage keeps, and ids that it drops
        "language": ({0, 1, 40, 41}, {42, 43, 44}),
        "near_duplicates": ({0, 1, 40, 42}, {41}),
        "repeated_passages": ({0, 1, 40, 42, 43}, {41}),
        "decontamination": ({0, 1, 42, 43}, {40, 41}),
    }[name]
    assert expected[0] <= ids and not expected[1] & ids


def test_one_row_of_each_class_is_kept_whatever_its_id(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    rows = [(5, one), (1, one), (1, one), (None, two), (None, two), (1, three), (None, None)]
    kept = corpus_pipeline.keep_one_of_each_class(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(1, one), (None, two), (1, three), (None, None)], key=str)
