"""Exact search for the vectors with the largest inner products.

A product is a cosine times two lengths, so long vectors are looked at first.  Candidates
lie in buckets of similar length.  A query's k-th best product so far, divided by its own
length and the longest of a bucket, is the cosine that a vector of this bucket must reach.
Above 1 the bucket is skipped.  A high cosine confines the query's leading coordinate to
a narrow range, which is looked up among the sorted coordinates of the bucket.  A low one
only excludes the bucket's shorter vectors.  What remains is multiplied out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from strata.llm.vectors import matrix, store_vectors, whole_numbers
from strata.workspace import Lakehouse, read_table

#: Vectors that one task compares with as many queries.
BLOCK_VECTORS = 8192

#: Vectors of a bucket, which share one threshold.
BUCKET_VECTORS = 1024

#: From this cosine on, ranges of the leading coordinate are narrower than a bucket.
COORDINATE_COSINE = 0.7

#: Computed thresholds are lowered by this share, since they are rounded.
SLACK = 1 - 1e-9


def _distinct(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Positions of the rows without repeats of the same id and vector."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    return np.array(sorted({(i, row.tobytes()): at for at, (i, row) in enumerate(zip(ids.tolist(), rows))}.values()))


def _in_coordinate_range(query: np.ndarray, cosine: float, order: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Vectors of a bucket whose component in the query's leading dimension allows a cosine of at least ``cosine``.

    ``ranked`` has the sorted components of the bucket's unit vectors for each dimension, and ``order`` their places.
    """
    lead = int(np.abs(query).argmax())
    own, turn = np.arccos(np.clip(query[lead] / np.linalg.norm(query), -1, 1)), np.arccos(min(cosine, 1.0))
    low, high = np.cos(min(own + turn, np.pi)), np.cos(max(own - turn, 0.0))
    first, last = np.searchsorted(ranked[:, lead], low - 1e-9), np.searchsorted(ranked[:, lead], high + 1e-9, "right")
    return order[first:last, lead]


def best_products(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, ids and products of the ``k`` best vectors of each query, as far as they reach its floor.

    Of equal products, the smaller ids are taken.  A vector with the query's own id isn't a candidate.
    """
    keep = _distinct(ids, vectors)
    lengths = np.linalg.norm(vectors[keep].astype(float), axis=1)
    keep, lengths = keep[np.argsort(-lengths)], np.sort(lengths)[::-1]
    ids, vectors = ids[keep], vectors[keep]
    own = np.linalg.norm(queries.astype(float), axis=1)
    exact = np.float64 if max(own, default=0) * max(lengths, default=0) < 1 << 53 else np.int64
    queries, vectors, floors = queries.astype(exact), vectors.astype(exact), floors.astype(float)
    best = np.empty(0, int), np.empty(0, ids.dtype), np.empty(0, exact)
    for first in range(0, len(ids), BUCKET_VECTORS):
        bucket, bucket_ids, bucket_lengths = (x[first:first + BUCKET_VECTORS] for x in (vectors, ids, lengths))
        # The least length that can reach the floor, and the cosine that the longest vector needs.
        with np.errstate(divide="ignore", invalid="ignore"):
            needed = np.where((floors > 0) & (own > 0), floors * SLACK / own, 0.0)
            cosine = np.where(needed > 0, needed / bucket_lengths[0], 0.0)
        narrow = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1))
        wide = np.flatnonzero(cosine < COORDINATE_COSINE)
        hits = [best]
        if len(wide):
            reach = np.searchsorted(-bucket_lengths, -needed[wide].min(), "right")
            products = queries[wide] @ bucket[:reach].T
            other = query_ids[wide, None] != bucket_ids[:reach]
            least = floors[wide]
            if reach > k:  # the bucket itself may raise the floor: its k-th best product, one more for the own id
                least = np.maximum(least, np.partition(products, -k - 1, axis=1)[:, -k - 1])
            row, column = np.nonzero((products >= least[:, None]) & other)
            hits.append((wide[row], bucket_ids[column], products[row, column]))
        if len(narrow):
            units = bucket / np.maximum(bucket_lengths, 1e-300)[:, None]
            order = np.argsort(units, axis=0)
            ranked = np.take_along_axis(units, order, axis=0)
            for q in narrow:
                at = _in_coordinate_range(queries[q], cosine[q], order, ranked)
                products = bucket[at] @ queries[q]
                good = (products >= floors[q]) & (bucket_ids[at] != query_ids[q])
                hits.append((np.full(good.sum(), q), bucket_ids[at][good], products[good]))
        number, found, score = (np.concatenate(column) for column in zip(*hits))
        order = np.lexsort((found, -score, number))
        number, found, score = number[order], found[order], score[order]
        rank = np.arange(len(number)) - np.searchsorted(number, number)
        full = rank == k - 1
        floors[number[full]] = np.maximum(floors[number[full]], score[full])
        best = number[rank < k], found[rank < k], score[rank < k]
    return best[0], best[1], best[2].astype(np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, store: Lakehouse, k: int = 20, *, id_column: str = "vec_id",
                 vector_column: str = "embedding", scale: int = 64) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id`` and ``score``: the ``k`` vectors with the largest inner products with each query.

    Components become ``floor(scale * x)``, so scores are exact.  All rows of ``vectors`` but those with the query's own id are
    candidates.  Of equal scores the smaller id comes first.

    Rows without an id, and vectors that are null or hold null or non-finite components, take no part.  Shorter vectors
    count as if they ended in zeros.  Repeated rows count once, and of several queries with one id the largest vector is taken.
    """
    def stored(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
        return store_vectors(rows.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).alias("id"), whole_numbers(vector_column, scale).alias("values")), store, name)

    rows, width = stored(vectors, "vectors")
    asked, query_width = stored(queries, "queries")
    width = max(width, query_width)
    asked = asked.groupBy("id").agg(F.max("values").alias("values"))
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    parts, blocks = -(-rows.count() // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_VECTORS) or 1
    # Equal lengths are told apart by a hash, or they would all lie in one part.
    rows = store.save(rows.withColumn("length", length).repartitionByRange(parts, F.desc("length"), F.xxhash64("id"))
                      .withColumn("dealt", F.spark_partition_id()), "parts")
    # Spark may deal rows to more partitions than asked for; neighbours then make one part.
    dealt = (rows.agg(F.max("dealt")).first()[0] or 0) + 1
    rows = rows.withColumn("part", F.expr(f"int(dealt * {min(parts, dealt)} div {dealt})"))
    parts = min(parts, dealt)
    asked = store.save(asked.select("id", "values", length.alias("length"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")), "blocks")

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        names = queries["id"].to_numpy()
        floors = queries["floor"].cast(pa.float64()).fill_null(-np.inf).to_numpy()
        number, found, score = best_products(names, matrix(queries["values"], width), floors, vectors["id"].to_numpy(),
                                             matrix(vectors["values"], width), k)
        return pa.table({"query_id": names[number], "id": found, "score": score})

    def searched(queries: DataFrame, vectors: DataFrame) -> DataFrame:
        id_type = rows.schema["id"].dataType.simpleString()
        return queries.select("part", "block", "id", "values", "floor").groupBy("part", "block").cogroup(
            vectors.select("part", "block", "id", "values").groupBy("part", "block")).applyInArrow(
            search, f"query_id {id_type}, id {id_type}, score long")

    # The longest vectors give each query a first floor.
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    first = store.save(searched(asked.withColumns({"part": F.lit(0), "floor": F.lit(None).cast("long")}),
                                rows.where("part = 0").withColumn("block", every_block)), "first")
    floors = first.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).alias("floor"))
    asked = store.save(asked.join(floors, "id", "left").withColumn(
        "needed", F.when((F.col("floor") > 0) & (F.col("length") > 0), F.col("floor") * SLACK / F.col("length")).otherwise(0.0)), "floors")
    if parts == 1:
        found = first
    else:
        # One row per part and per block: these are broadcast, never the vectors, of which each pair of a part and a block gets a copy.
        longest = rows.where("part > 0").groupBy(F.col("part").alias("searched")).agg(F.max("length").alias("longest"))
        least = asked.groupBy(F.col("block").alias("asking")).agg(F.min("needed").alias("least"))
        found = first.union(searched(
            asked.join(F.broadcast(longest), F.col("longest") >= F.col("needed")).withColumnRenamed("searched", "part"),
            rows.where("part > 0").join(F.broadcast(least), F.col("length") >= F.col("least")).withColumnRenamed("asking", "block")))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def run_exact_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty best products of every twentieth embedding with all others."""
    vectors = read_table(spark, folder, "embeddings")
    found = top_products(vectors, vectors.where("vec_id % 20 = 0"), Lakehouse.create(spark, "vector_search"))
    return found.withColumnRenamed("id", "vec_id")
