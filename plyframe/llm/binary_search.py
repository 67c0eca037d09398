"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into segments, and the codes of a block are indexed by the value of each
segment. If every segment of a code differs from the query's in more than ``r`` bits,
the codes differ in at least ``(r + 1)`` bits per segment. So the search looks up the
segment values at distance 0, then 1, and so on, computes the true distance of what it
meets, and stops once the ``k``-th best distance is below anything not met yet.

Codes and queries are dealt out in blocks of bounded size. Every block of queries meets
every block of codes in one task, which returns ``k`` rows for each query.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plyframe.llm.tables import read_columns

_BITS = 16  # of a segment
_CODES, _QUERIES = 50_000, 2_000  # of a block


@lru_cache(maxsize=_BITS + 1)
def _flips(distance: int) -> np.ndarray:
    """All segment values with the given number of bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(_BITS), distance)], np.int64)


def sign_codes(vectors: pd.Series) -> np.ndarray:
    """One bit per dimension, set where a vector is positive, in segments of 16 bits."""
    width = max(map(len, vectors), default=0)
    signs = np.zeros((len(vectors), -(-max(width, 1) // _BITS) * _BITS), bool)
    for row, vector in zip(signs, vectors, strict=True):
        row[:len(vector)] = np.asarray(vector, float) > 0
    return np.packbits(signs, axis=1).view(">u2").astype(np.uint16)


class MultiIndex:
    """The codes of one block, indexed by each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.bounds = [np.searchsorted(column[order], np.arange((1 << _BITS) + 1))
                       for column, order in zip(codes.T, self.order, strict=True)]

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """All codes within the ``k``-th smallest distance, ties included, and their distances."""
        segments = len(query)
        distance = np.full(len(self.codes), -1, np.int64)
        counts = np.zeros(segments * _BITS + 1, np.int64)
        k = min(k, len(self.codes))
        for radius in range(_BITS + 1):
            for segment in range(segments):
                values = _flips(radius) ^ int(query[segment])
                low, high = self.bounds[segment][values], self.bounds[segment][values + 1]
                full = high > low
                if full.any():
                    met = np.concatenate([self.order[segment][a:b] for a, b in
                                          zip(low[full].tolist(), high[full].tolist(), strict=True)])
                    met = met[distance[met] < 0]
                    found = np.bitwise_count(self.codes[met] ^ query).sum(axis=1, dtype=np.int64)
                    distance[met] = found
                    counts += np.bincount(found, minlength=len(counts))
                # Codes not met differ by more than radius here and before, by radius or more after.
                covered = segments * radius + segment
                if counts[:covered + 1].sum() >= k:
                    kth = int(np.searchsorted(np.cumsum(counts), k))
                    near = np.flatnonzero((distance >= 0) & (distance <= kth))
                    return near, distance[near]
        return np.flatnonzero(distance >= 0), distance[distance >= 0]


def hamming_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows to each query row by Hamming distance of sign codes, itself included.

    Returns ``query_id``, ``neighbour_id``, ``distance`` and ``rank``; ties go to the smaller key.
    Rows without a key or vector are left out; missing elements count as not positive.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), is_query.alias("query"))
    rows = rows.where("key is not null and vector is not null")
    total, asked = rows.agg(F.count("*"), F.count_if("query")).first()
    code_blocks, query_blocks = -(-total // _CODES) or 1, -(-asked // _QUERIES) or 1

    def spread(frame: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("key"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    codes = spread(rows.select("key", "vector"), "code_block", code_blocks, "query_block", query_blocks)
    queries = spread(rows.where("query").select("key", "vector"), "query_block", query_blocks,
                     "code_block", code_blocks)

    def search(codes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [(np.zeros(0, np.int64),) * 3]
        if len(codes) and len(queries):
            joined = sign_codes(pd.concat([codes["vector"], queries["vector"]], ignore_index=True))
            index, keys = MultiIndex(joined[:len(codes)]), codes["key"].to_numpy()
            for query, code in zip(queries["key"], joined[len(codes):], strict=True):
                near, distance = index.nearest(code, k)
                best = np.lexsort((keys[near], distance))[:k]
                out.append((np.full(len(best), query), keys[near][best], distance[best]))
        return pd.DataFrame(dict(zip(("query_id", "neighbour_id", "distance"),
                                     map(np.concatenate, zip(*out, strict=True)), strict=True)))

    found = (codes.groupBy("code_block", "query_block").cogroup(queries.groupBy("code_block", "query_block"))
             .applyInPandas(search, "query_id long, neighbour_id long, distance long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The nearest embeddings to every hundredth one, among all."""
    vectors = read_columns(spark, sf_dir, "embeddings", "vec_id", "embedding")
    return hamming_neighbours(vectors, F.col("vec_id") % 100 == 0, k)
