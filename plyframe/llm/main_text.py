"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates. The blocks of all its pages are aligned by
their slots: the labels of the elements they stand in, their text, and which of the
page's equal blocks they are. A slot that nearly all pages of a layout fill alike belongs
to the template, and slots whose text varies hold content. The template, a layout's
wrapper, is then taken off each of its pages, slot by slot, along with elements that are
furniture by name on any page, such as navigation, adverts, footers and forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm.dom import blocks, parse
from plyframe.llm.tables import read_columns, written

#: Different pages that a template must stand on, and their share of a layout's pages.
LEAST, SHARE = 4, 0.9
#: Pages share a layout if their containers agree down to one of these depths; 0 takes a host as one layout.
_DEPTHS = (0, 4, 200)
_CONTAINERS = frozenset("html body div section article main center header table tbody tr td".split())
_NUMBER = re.compile(r"\d+")


def _hashed(*parts: object) -> int:
    data = "\0".join(map(str, parts)).encode("utf-8", "replace")
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "big", signed=True)


def page_slots(host: str, found: list[tuple[str, str]]) -> tuple[list[int], list[int]]:
    """The slots of a page's blocks, and the layouts it belongs to, from coarse to fine.

    Numbers in labels are masked, as many pages carry their own id there.
    """
    seen: Counter = Counter()
    slots, frames = [], set()
    for path, text in found:
        path = _NUMBER.sub("0", path)
        seen[path, text] += 1
        slots.append(_hashed(host, path, text, seen[path, text]))
        frames.add(path)
    containers = set()
    for path in frames:
        labels = path.split("/")[1:]
        inner = next((i for i, x in enumerate(labels) if x.split(".")[0] not in _CONTAINERS), len(labels))
        containers.add(tuple(labels[:inner]))
    return slots, [_hashed(host, depth, sorted({c[:depth] for c in containers})) for depth in _DEPTHS]


def layout_templates(pages: DataFrame) -> DataFrame:
    """(layout, template slots) of the layouts whose pages share any.

    ``pages`` has the columns ``slots``, ``sizes`` (characters in each) and ``layouts``. Equal
    pages count once. Nothing is taken for template if it makes up half of a layout's text or
    more: such pages are copies of one article.
    """
    different = written(pages.where(F.size("slots") > 0).withColumn("page", F.xxhash64("slots"))
                        .dropDuplicates(["page"]))
    filled = different.select("layouts", F.explode(F.arrays_zip("slots", "sizes")).alias("s"))
    repeated = written(filled.groupBy(F.col("s.slots").alias("slot")).agg(F.count("*").alias("n"))
                       .where(F.col("n") >= LEAST).select("slot"))
    layouts = (different.select(F.explode("layouts").alias("layout"),
                                F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("size"))
               .groupBy("layout").agg(F.count("*").alias("pages"), F.avg("size").alias("page_size"))
               .where(F.col("pages") >= LEAST))
    return (filled.select("layouts", F.col("s.slots").alias("slot"), F.col("s.sizes").alias("size"))
            .join(repeated, "slot").select(F.explode("layouts").alias("layout"), "slot", "size")
            .groupBy("layout", "slot").agg(F.count("*").alias("n"), F.max("size").alias("size"))
            .where(F.col("n") >= LEAST).join(layouts, "layout").where(F.col("n") >= SHARE * F.col("pages"))
            .groupBy("layout").agg(F.collect_list("slot").alias("template"), F.sum("size").alias("size"),
                                   F.max("page_size").alias("page_size"))
            .where(2 * F.col("size") < F.col("page_size")).select("layout", "template"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url",
                      source: str = "html") -> DataFrame:
    """Per page: its key, url and ``text``, one line per block of the article, in page order.

    Null and empty pages, and pages of furniture alone, give an empty text. A page without a
    readable host, or with fewer than ``LEAST`` different pages on its host, is freed of
    furniture only.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(source).alias("html"),
                        F.when(host != "", host).alias("host"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, slots, layouts = [], [], []
            for content, name in zip(frame["html"], frame["host"], strict=True):
                found = list(blocks(parse(content))) if isinstance(content, str) else []
                own = page_slots(name, found) if isinstance(name, str) else ([], [])
                texts.append([t for _, t in found])
                slots.append(own[0])
                layouts.append(own[1])
            yield pd.DataFrame({"key": frame["key"], "url": frame["url"], "texts": texts, "slots": slots,
                                "layouts": layouts})

    kind = rows.schema["key"].dataType.simpleString()
    parsed = written(rows.mapInPandas(run, f"key {kind}, url string, texts array<string>, slots array<long>, "
                                           "layouts array<long>"))
    templates = written(layout_templates(parsed.select("slots", F.transform("texts", F.length).alias("sizes"),
                                                       "layouts")))
    found = parsed
    for i in range(len(_DEPTHS)):
        template = templates.select(F.col("layout").alias(f"layout{i}"), F.col("template").alias(f"template{i}"))
        found = found.join(template, F.get("layouts", F.lit(i)) == F.col(f"layout{i}"), "left")
    known = F.concat(*[F.coalesce(f"template{i}", F.array().cast("array<long>")) for i in range(len(_DEPTHS))])
    content = F.filter("texts", lambda _, i: ~F.coalesce(F.array_contains("known", F.get("slots", i)), F.lit(False)))
    return (found.withColumn("known", known)
            .select(F.col("key").alias(key), "url", F.array_join(content, "\n").alias("text")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = read_columns(spark, sf_dir, "pages", "page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
