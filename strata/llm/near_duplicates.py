"""Near-duplicate documents by min-max hashing of word shingles.

One hash function orders a document's shingles in a random way; both its
smallest and its largest value are kept, so each evaluation gives two
independent samples of the set.  Groups of these values are band keys.
Documents that share a key are candidates; exact similarity on the full
shingle sets decides which of them are linked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.components import connected_components
from strata.llm.texts import (LOWER, NOT_SPACE, find_words, mixed, shingle_hashes, slices, text_bytes,
                              word_hashes)
from strata.workspace import Lakehouse, read_table

#: Shingles that one block of a cluster holds; larger clusters are compared block by block.
BLOCK_SHINGLES = 2_000_000

#: Shingles of small clusters that are handed over together.
GROUP_SHINGLES = 200_000


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, bounds = text_bytes(column)
    for i, j in slices(bounds):
        part, own = LOWER[data[bounds[i]:bounds[j]]], bounds[i:j + 1] - bounds[i]
        starts, ends, first = find_words(part, own, NOT_SPACE)
        hashes, runs = shingle_hashes(word_hashes(part, starts, ends), first, size)
        for a, b in zip(runs[:-1], runs[1:]):
            yield np.unique(hashes[a:b])


def _signer(size: int, permutations: int, rows: int):
    multipliers = (np.random.default_rng(7).integers(0, 1 << 32, permutations, np.uint32) | np.uint32(1))[:, None]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, bands = [], [], []
            for shingles in _shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                if not len(shingles):
                    digests.append(None)
                    bands.append([])
                    continue
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                low, high = np.full(permutations, 0xFFFFFFFF, np.uint32), np.zeros(permutations, np.uint32)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for k in range(0, len(short), 4096):
                    hashed = multipliers * (short[k:k + 4096] ^ np.uint32(0x5BD1E995))
                    np.minimum(low, hashed.min(axis=1), out=low)
                    np.maximum(high, hashed.max(axis=1), out=high)
                values = np.concatenate([low, high]).astype(np.uint64)
                values = values[:len(values) // rows * rows].reshape(rows, -1)
                keys = np.arange(values.shape[1], dtype=np.uint64)
                for row in values:
                    keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
                bands.append(keys.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["id", "n_shingles", "digest", "bands"])

    return sign


def _set_reader(shingle_sets: Callable[[pa.Array], Iterator[np.ndarray]]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[2:], pa.array(sets, pa.binary())],
                                             names=["id", "cluster", "bundle", "blocks", "shingles"])

    return read


def _linker(percent: float):
    def link(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple]:
        """Links that join the same documents as all links between the given documents.

        Starting from one document, every document reached is compared with all that aren't yet reached.
        """
        sizes = np.array([len(s) for s in sets])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        marked = np.zeros(codes.max() + 1, np.int32)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        left, found = np.arange(len(ids)), []
        left_codes = codes
        while len(left) > 1:
            reached, left = [left[0]], left[1:]
            left_codes = left_codes[sizes[reached[0]]:]
            while reached and len(left):
                at = reached.pop()
                own = codes[bounds[at]:bounds[at + 1]]
                marked[own] = 1
                starts = np.concatenate([[0], np.cumsum(sizes[left])[:-1]])
                shared = np.add.reduceat(marked[left_codes], starts)
                marked[own] = 0
                near = 100 * shared >= percent * (sizes[left] + sizes[at] - shared)
                if near.any():
                    found += [(ids[at], ids[x]) for x in left[near]]
                    reached += list(left[near])
                    left_codes = left_codes[np.repeat(~near, sizes[left])]
                    left = left[~near]
        return found

    def link_clusters(group: pd.DataFrame) -> pd.DataFrame:
        ids, sets = group["id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        found = []
        for at in group.groupby("cluster").indices.values():
            found += link(ids[at], [sets[i] for i in at])
        return pd.DataFrame(found, columns=["a", "b"])

    return link_clusters


def links_in_clusters(texts: DataFrame, members: DataFrame, shingle_sets: Callable[[pa.Array], Iterator[np.ndarray]],
                      percent: float) -> DataFrame:
    """``a`` and ``b``: links that join the same texts as all links between texts of one cluster do.

    ``texts`` has ``id`` and ``text``, ``members`` the ``id``, ``cluster`` and ``n_shingles`` of those to compare, and
    ``shingle_sets`` makes the sorted set of each text.  The sets of a cluster meet in one task, or in blocks of bounded
    size, every two of which are compared.  Small clusters come to a task in bundles.
    """
    kind = texts.schema["id"].dataType.simpleString()
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("n_blocks"))
    bundles = (members.agg(F.sum("n_shingles")).first()[0] or 0) // GROUP_SHINGLES + 1
    bundle = F.when(F.col("n_blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(bundles))).otherwise(F.xxhash64("cluster"))
    members = members.join(blocks, "cluster").select("id", "cluster", "n_blocks", bundle.alias("bundle"))
    own = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1),
                        lambda other: F.least(own, other) * F.col("n_blocks") + F.greatest(own, other))
    sets = texts.join(members, "id").select("id", "text", "cluster", "bundle", pairs.alias("blocks")).mapInArrow(
        _set_reader(shingle_sets), f"id {kind}, cluster {kind}, bundle long, blocks array<long>, shingles binary")
    return sets.select("id", "cluster", "bundle", "shingles", F.explode("blocks").alias("block")).groupBy(
        "bundle", "block").applyInPandas(_linker(percent), f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5,
                    percent: int = 75, permutations: int = 80, band_rows: int = 4) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` and ``kept``, beside its id.

    A document's set holds the distinct runs of ``shingle_words`` words, split at
    white space with A-Z in lower case.  Two documents are linked if their sets'
    intersection is at least ``percent`` of their union.  ``component_id`` is the
    smallest id that can be reached by links, and only that document is kept.

    Null and empty texts have an empty set and are linked with nothing.  Rows that
    repeat an id each get that id's component.  Equal sets are compared only once.
    Candidates that hang together form a cluster; the sets of a cluster meet in one task,
    or in blocks of bounded size, every two of which are compared.
    With the defaults, a pair at the threshold shares a band with a probability over 0.9999.
    """
    spark = docs.sparkSession
    store = Lakehouse.create(spark, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = store.save(texts.mapInArrow(_signer(shingle_words, permutations, band_rows),
                                         f"id {kind}, n_shingles long, digest binary, bands array<long>"), "signatures")
    firsts = store.save(signed.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min(F.struct("id", "n_shingles", "bands")).alias("first")).select("digest", "first.*"), "firsts")

    keys = firsts.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = connected_components(keys.join(shared, "key").select("id", "leader"), "id", "leader", store, "clusters")
    members = clusters.select(F.col("node").alias("id"), F.col("component").alias("cluster")).union(
        clusters.select("component", "component").distinct())
    members = members.join(firsts.select("id", "n_shingles"), "id")
    links = links_in_clusters(texts, members, partial(_shingle_sets, size=shingle_words), percent)
    components = connected_components(links, "a", "b", store, "components").withColumnRenamed("node", "first_id")

    same = firsts.select("digest", F.col("id").alias("first_id")).join(components, "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "id")
    return signed.join(same, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of near-duplicate documents, of which the one with the smallest id is kept."""
    return near_duplicates(read_table(spark, folder, "documents"))
