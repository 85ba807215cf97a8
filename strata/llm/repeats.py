"""Passages that repeat across documents, byte by byte, found by local marks.

Every string of the given length has a mark: the lowest hash of the 16 bytes at any place inside it.  Neighbouring
strings mostly share one, so a document is a row of stretches, a twentieth as many as it has bytes.  Most stretches have a
mark of their own and repeat nothing; most others equal a whole stretch of an earlier document.  Only the rest, mostly
at the ends of repeated passages, is compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from strata.llm.texts import mixed, slices, text_bytes
from strata.workspace import Lakehouse, read_table

#: Bytes that a mark is the hash of.
_MARK = 16


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:])


def _hashes(data: np.ndarray, at: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at each place; zeros follow the data."""
    padded = np.append(data, np.zeros(length + 8, np.uint8))
    words = np.ndarray((len(padded) - 7,), "<u8", padded, strides=(1,))
    found = np.full(len(at), seed, np.uint64)
    for k in range(0, length, 8):
        word = words[at + k]
        if length - k < 8:
            word <<= np.uint64(8 * (8 - length + k))
        found = mixed(found * np.uint64(0x9E3779B97F4A7C15) + word)
    return found


def _mark_places(grams: np.ndarray, marks: np.ndarray, at: np.ndarray, end: np.ndarray, width: int) -> np.ndarray:
    """Where the mark of each stretch lies, or -1 if it occurs there more than once."""
    edge = np.full(width, np.uint64(0xFFFFFFFFFFFFFFFF))
    places = np.flatnonzero(grams == ~_lowest(np.concatenate([edge, ~marks, edge]), width + 1))
    first, last = np.searchsorted(places, at), np.searchsorted(places, end + width)
    place, times = np.full(len(at), -1), np.where(last - first > 8, 2, 0)
    for k in range(8):
        here = places[np.minimum(first + k, len(places) - 1)]
        hit = (first + k < last) & (grams[here] == marks[at])
        place, times = np.where(hit, here, place), times + hit
    return np.where(times == 1, place, -1)


def _stretches(length: int):
    """Stretches of ``n`` neighbouring strings of ``length`` bytes with a common mark.

    ``place`` holds the text's CRC and where the first string starts, 32 bits each.  ``body`` is a hash of all bytes of the stretch,
    and ``sides`` has the mark's distance from its start and 16 bits of hashes of those before and after the mark.  A string reaches
    that far on one side at least, so a string that two stretches share has an equal side in both.  ``sides`` is null where the mark recurs.
    """
    width = length - _MARK
    half = -(-width // 2)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, all_bounds = text_bytes(batch.column(2))
            for i, j in slices(all_bounds, 1 << 20):
                data, bounds = whole[all_bounds[i]:all_bounds[j]], all_bounds[i:j + 1] - all_bounds[i]
                full = np.flatnonzero(np.diff(bounds) >= length)
                if not len(full):
                    continue
                grams = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
                grams = mixed(mixed(grams[:-8]) + grams[8:])
                marks = _lowest(grams, width + 1)
                edges = np.zeros(len(marks) + 1, np.int8)
                edges[bounds[full]] = 1
                edges[bounds[full + 1] - length + 1] = -1
                inside = np.cumsum(edges, dtype=np.int8) > 0
                changes = np.concatenate([[True], marks[1:] != marks[:-1], [True]])
                at = np.flatnonzero(inside[:-1] & (changes[:-1] | (edges[:-1] == 1)))
                end = np.flatnonzero(inside[:-1] & (changes[1:] | ~inside[1:])) + 1
                body = mixed(_hashes(data, at, length) + mixed(_hashes(data, end - 1, length) + (end - at).astype(np.uint64)))
                place = _mark_places(grams, marks, at, end, width)
                before, after = (_hashes(data, np.maximum(x, 0), half) >> np.uint64(48) for x in (place - half, place + _MARK))
                sides = (place - at) << 32 | (before << np.uint64(16) | after).astype(np.int64)
                row = np.searchsorted(bounds, at, "right") - 1
                crc = batch.column(1).to_numpy(zero_copy_only=False)[row + i].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + i)), pa.array(crc << 32 | at - bounds[row]), pa.array(end - at),
                     pa.array(marks[at].view(np.int64)), pa.array(body.view(np.int64)), pa.array(sides, mask=place < 0)],
                    names=["id", "place", "n", "mark", "body", "sides"])

    return stretches


def _places(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``at`` and ``end`` of each row's stretches."""
    bounds, at, end = column.offsets.to_numpy(), *(column.values.field(k).to_numpy() for k in (0, 1))
    for i, j in zip(bounds[:-1], bounds[1:]):
        yield at[i:j], end[i:j]


def _strings(length: int):
    """Two hashes, of 64 and 32 bits, of each string of the given stretches; ``place`` is as in ``_stretches``."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, bounds = text_bytes(batch.column(2))
            for k, (first, end) in enumerate(_places(batch.column(3))):
                data, sizes = whole[bounds[k]:bounds[k + 1]], end - first
                at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                a, b = _hashes(data, at, length), _hashes(data, at, length, seed=2) >> np.uint64(32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(at), k))), pa.array(np.int64(batch.column(1)[k].as_py()) << 32 | at),
                     pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["id", "place", "a", "b"])

    return strings


def _cutter(length: int):
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, bounds = text_bytes(batch.column(1))
            spans, kept = [], []
            for k, (at, end) in enumerate(_places(batch.column(2))):
                data = whole[bounds[k]:bounds[k + 1]]
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, at, 1)
                np.add.at(edges, end + length - 1, -1)
                covered = np.cumsum(edges)[:-1] > 0
                changes = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))).reshape(-1, 2)
                spans.append([{"start": int(a), "end": int(b)} for a, b in changes])
                kept.append(data[~covered].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, spans_type), pa.array(kept, pa.binary())],
                                             names=["id", "spans", "kept"])

    return cut


def _differ(column: str, *keys: str) -> Column:
    """Whether rows with the same ``keys`` have more than one value."""
    rows = Window.partitionBy(*keys)
    return F.min(column).over(rows) < F.max(column).over(rows)


def cut_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """``spans`` (``start`` and ``end`` in UTF-8 bytes) that repeat earlier documents, and the ``kept`` bytes, beside each id.

    A byte is cut if a string of ``length`` bytes (at least 16) that covers it also starts in a document with a smaller
    id.  Strings never cross documents, and all are judged on the input.  Ids must be whole numbers.
    Null, empty and shorter texts are kept as they are; rows that repeat an id count as one document's.
    Strings are taken as equal if 96 bits of hashes are.
    """
    store = Lakehouse.create(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.crc32(F.col(text_column).cast("string")).alias("crc"),
                        F.col(text_column).alias("text"))
    stretches = texts.where("id IS NOT NULL").mapInArrow(
        _stretches(length), "id long, place long, n long, mark long, body long, sides long")
    recurs = F.bool_or(F.col("sides").isNull()).over(Window.partitionBy("mark"))
    shared = stretches.select("*", recurs.alias("recurs"), _differ("id", "mark").alias("shared")).where("shared")
    crc, at = F.shiftrightunsigned("place", 32), F.col("place").bitwiseAND(0xFFFFFFFF)
    shared = shared.select("id", crc.alias("crc"), at.alias("at"), (at + F.col("n")).alias("end"), "mark", "body",
                           "recurs", (at + F.shiftright("sides", 32)).alias("mark_at"), F.shiftright("sides", 16).bitwiseAND(0xFFFF).alias("before"),
                           F.col("sides").bitwiseAND(0xFFFF).alias("after"))
    whole = F.min("id").over(Window.partitionBy("mark", "body")) < F.col("id")
    every = whole | (F.col("recurs") & _differ("body", "mark"))
    # Strings that reach far to a side that no other stretch has need not be compared.
    width = length - _MARK
    first = F.when(every | _differ("body", "mark", "before"), F.col("at")).otherwise(F.greatest("at", F.col("mark_at") - width // 2))
    end = F.when(every | _differ("body", "mark", "after"), F.col("end")).otherwise(F.least("end", F.col("mark_at") - (width + 1) // 2 + 1))
    shared = shared.select("id", "crc", first.alias("at"), end.alias("end"), whole.alias("whole"), (
        every | _differ("body", "mark", "before") | _differ("body", "mark", "after")).alias("compare"))
    shared = store.save(shared.where("compare AND at < end").drop("compare"), "stretches")

    place = F.collect_list(F.struct("at", "end")).alias("places")
    strings = texts.join(shared.where("NOT whole").groupBy("id", "crc").agg(place), ["id", "crc"]).select("id", "crc", "text", "places").mapInArrow(
        _strings(length), "id long, place long, a long, b long")
    strings = strings.select("id", crc.alias("crc"), at.alias("at"), (at + 1).alias("end"), F.min("id").over(Window.partitionBy("a", "b")).alias("first"))
    strings = store.save(strings.where("first < id").drop("first"), "strings")

    found = shared.where("whole").select("id", "crc", "at", "end").union(strings).groupBy("id", "crc").agg(place)
    return texts.join(found, ["id", "crc"], "left").select("id", "text", "places").mapInArrow(
        _cutter(length), "id long, spans array<struct<start: bigint, end: bigint>>, kept binary").withColumnRenamed("id", id_column)


def run_cut_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a checksum of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
