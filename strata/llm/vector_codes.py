"""Short codes for vectors, found by gathers over dictionaries of their values.

A vector is cut into parts, and each part is replaced by the number of its nearest entry
in a codebook.  Components are whole numbers, of which few differ.  For each dimension the
squared differences of every distinct value to all entries are tabulated once; the
distances of a part are then sums of table rows, looked up by the values' dictionary codes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from strata.llm.vectors import matrix, store_vectors, whole_numbers
from strata.workspace import Lakehouse, read_table


def part_bounds(width: int, parts: int) -> list[tuple[int, int]]:
    """First and last dimension (exclusive) of each part; parts differ by one dimension at most."""
    return [(width * i // parts, width * (i + 1) // parts) for i in range(parts)]


def nearest_entries(rows: np.ndarray, codebook: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry (the first of several) of each part of each row, and its squared distance."""
    codes, errors = np.zeros((2, len(rows), parts), np.int64)
    for part, (first, last) in enumerate(part_bounds(rows.shape[1], parts)):
        distances = np.zeros((len(rows), len(codebook)), np.int64)
        for d in range(first, last):
            values, code = np.unique(rows[:, d], return_inverse=True)
            distances += np.square(values[:, None] - codebook[:, d])[code]
        codes[:, part] = distances.argmin(axis=1)
        errors[:, part] = distances.min(axis=1)
    return codes, errors


def _refined(rows: DataFrame, codebook: np.ndarray, parts: int) -> np.ndarray:
    """The codebook with each used entry replaced by the floored mean of its parts."""
    entries, width = codebook.shape
    part_of = np.repeat(np.arange(parts), [b - a for a, b in part_bounds(width, parts)])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((entries, width), np.int64), np.zeros((entries, parts), np.int64)
        for batch in batches:
            values = matrix(batch.column(0), width)
            codes, _ = nearest_entries(values, codebook, parts)
            np.add.at(total, (codes[:, part_of], np.arange(width)), values)
            np.add.at(count, (codes, np.arange(parts)), 1)
        at = np.indices((entries, width)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*at, total.ravel(), count[:, part_of].ravel())],
                                         ["entry", "dimension", "total", "count"])

    found = rows.select("values").mapInArrow(sums, "entry long, dimension long, total long, count long")
    mean = codebook.copy()
    # One row for each number of the codebook, however many vectors there are.
    for r in found.groupBy("entry", "dimension").agg(F.sum("total").alias("total"), F.sum("count").alias("n")).where("n > 0").collect():
        mean[r["entry"], r["dimension"]] = r["total"] // r["n"]
    return mean


def compress_vectors(vectors: DataFrame, store: Lakehouse, *, id_column: str = "vec_id", vector_column: str = "embedding",
                     keep: tuple[str, ...] = (), scale: int = 256, parts: int = 16, entries: int = 64,
                     rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``codes`` (an entry number for each part) and ``error`` (the squared distance to those entries) of
    every vector, beside its id and the columns ``keep``; and the codebook, one row per entry.

    Components become ``floor(scale * x)``.  The codebook starts as the ``entries`` vectors with the smallest ids
    (fewer, if there are fewer) and is refined ``rounds`` times.

    Vectors that are null or hold null or non-finite components are left out.  Shorter vectors count as if they
    ended in zeros, ids that are null come last, and repeated rows are coded each.  An empty table gives no rows.
    """
    columns = {"id": F.col(id_column), **{f"kept_{i}": F.col(c) for i, c in enumerate(keep)}}
    rows, width = store_vectors(vectors.select(whole_numbers(vector_column, scale).alias("values"),
                                               *[c.alias(name) for name, c in columns.items()]), store, "vectors")
    seeds = rows.orderBy(F.col("id").asc_nulls_last(), "values").select("values").limit(entries).collect()
    codebook = np.zeros((len(seeds), width), np.int64)
    for entry, row in zip(codebook, seeds):
        entry[:len(row["values"])] = row["values"]
    for _ in range(rounds):
        codebook = _refined(rows, codebook, parts)

    names = list(columns)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = nearest_entries(matrix(batch.column(0), width), codebook, parts)
            lists = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * parts, codes.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], lists, pa.array(errors.sum(axis=1))],
                                             [*names, "codes", "error"])

    types = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in names)
    coded = rows.mapInArrow(encode, f"{types}, codes array<int>, error long")
    return coded.select(F.col("id").alias(id_column), *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], "codes", "error"), codebook


def codebook_digest(codebook: np.ndarray, parts: int) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position, with commas between them."""
    numbers = [str(x) for a, b in part_bounds(codebook.shape[1], parts) for x in codebook[:, a:b].ravel().tolist()]
    return hashlib.sha256(",".join(numbers).encode()).hexdigest()


def run_vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as codes of sixteen parts, with the error of each vector and of all vectors of its label."""
    store, parts = Lakehouse.create(spark, "vector_codes"), 16
    coded, codebook = compress_vectors(read_table(spark, folder, "embeddings"), store, keep=("label",), parts=parts)
    coded = store.save(coded, "coded")
    # Both sides are stored, so that the vectors of a common label can be split over tasks.
    totals = store.save(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(codebook_digest(codebook, parts)).alias("codebooks_sha256"))
