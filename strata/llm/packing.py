"""Packing tokenized documents into fixed-length training sequences.

Each task packs its own documents with a fixed number of open windows, so
memory stays the same for any amount of text.  The windows that are still open
at the end are repacked together by ever fewer tasks until one is left.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from strata.workspace import Lakehouse, read_table

#: How byte-level BPE splits text into parts that are encoded one by one.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_END_OF_TEXT = "<|endoftext|>"

#: Tasks whose open windows one task of the next round repacks.
_FAN_IN = 64

_PIECES = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("open", pa.bool_())])


def load_tokenizer(ranks_path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer from a file of base64 tokens and their ranks; the end-of-text mark follows them."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


@cache
def _plain_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(tokenizer: tiktoken.Encoding, text: str, json_path: str) -> list[int]:
    """The ids of a text.

    Very long runs of blanks are too much for the fast tokenizer, which then panics; the slower one in ``json_path`` gives the same ids.
    """
    try:
        if _END_OF_TEXT in text:
            return tokenizer.encode(text, allowed_special="all")
        return tokenizer.encode_ordinary(text)
    except BaseException as error:
        if type(error).__name__ != "PanicException":
            raise
        return _plain_tokenizer(json_path).encode(text, add_special_tokens=False).ids


class Packer:
    """Places pieces of documents in a bounded number of open windows.

    A piece goes to the window that it leaves with the least room.  If none has
    room for it, the fullest window is closed; it first takes the head of the piece
    if at least ``least_piece`` tokens fit.
    """

    def __init__(self, length: int, open_windows: int, least_piece: int, first_sequence: int):
        self.length, self.open_windows, self.least_piece = length, open_windows, least_piece
        self.next_sequence = first_sequence
        self.room: list[tuple[int, int]] = []  # of the open windows, sorted, with their sequence ids
        self.windows: dict[int, list[tuple]] = {}

    def add(self, doc, start: int, doc_tokens: int, ids: np.ndarray) -> Iterator[tuple]:
        """Place a piece; gives the rows of all windows that this closes."""
        while len(ids):
            if len(ids) >= self.length:
                yield doc, start, doc_tokens, ids[:self.length], self._new(), 0, False
                start, ids = start + self.length, ids[self.length:]
                continue
            at = bisect_left(self.room, (len(ids), -1))
            if at == len(self.room) and len(self.room) >= self.open_windows:
                room, fullest = self.room.pop(0)
                rows = self.windows.pop(fullest)
                if room >= self.least_piece:
                    rows.append((doc, start, doc_tokens, ids[:room], fullest, self.length - room))
                    start, ids = start + room, ids[room:]
                for row in rows:
                    yield *row, False
                continue
            if at == len(self.room):
                room, sequence = self.length, self._new()
                self.windows[sequence] = []
            else:
                room, sequence = self.room.pop(at)
            rows = self.windows[sequence]
            rows.append((doc, start, doc_tokens, ids, sequence, self.length - room))
            room -= len(ids)
            if room:
                insort(self.room, (room, sequence))
            else:
                for row in self.windows.pop(sequence):
                    yield *row, False
            return

    def leftovers(self) -> Iterator[tuple]:
        for rows in self.windows.values():
            for row in rows:
                yield *row, True

    def _new(self) -> int:
        self.next_sequence += 1
        return self.next_sequence - 1


def _batches(rows: Iterator[tuple], size: int = 1024) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row[:3] + (row[3].tobytes(),) + row[4:])
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _PIECES.types)], schema=_PIECES)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _PIECES.types)], schema=_PIECES)


def _first_sequence(turn: int) -> int:
    """Sequence ids of a task: unlike those of all other tasks and rounds."""
    return (turn << 58) + (TaskContext.get().partitionId() << 34)


def _document_packer(ranks_path: str, end_id: int, shape: tuple[int, int, int]):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        json_path = os.path.splitext(ranks_path)[0] + ".json"
        tokenizer, packer = load_tokenizer(ranks_path), Packer(*shape, _first_sequence(0))
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(token_ids(tokenizer, text.as_py() or "", json_path) + [end_id], np.dtype("<u4"))
                yield from packer.add(doc, 0, len(ids), ids)
        yield from packer.leftovers()

    return lambda batches: _batches(pieces(batches))


def _leftover_packer(shape: tuple[int, int, int], turn: int, last: bool):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        packer = Packer(*shape, _first_sequence(turn))
        for batch in batches:
            for doc, start, total, ids in zip(*(batch.column(k).to_pylist() for k in range(4))):
                yield from packer.add(doc, start, total, np.frombuffer(ids, np.dtype("<u4")))
        yield from _closed(packer) if last else packer.leftovers()

    return lambda batches: _batches(pieces(batches))


def _closed(packer: Packer) -> Iterator[tuple]:
    """Fill windows from the last open ones; what is left makes sequences whose lengths are powers of two."""
    rows = [row[:4] for row in packer.leftovers()]
    total = sum(len(ids) for *_, ids in rows)
    sizes = [packer.length] * (total // packer.length)
    sizes += [1 << k for k in reversed(range(packer.length.bit_length())) if total % packer.length >> k & 1]
    at, sequence = 0, packer._new() if sizes else 0
    for doc, start, doc_tokens, ids in rows:
        while len(ids):
            part = ids[:sizes[0] - at]
            yield doc, start, doc_tokens, part, sequence, at, False
            start, ids, at = start + len(part), ids[len(part):], at + len(part)
            if at == sizes[0]:
                at, sequence = 0, packer._new()
                sizes.pop(0)


def pack_documents(docs: DataFrame, ranks_path: str, *, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 2048, end_id: int = 1, open_windows: int = 64, least_piece: int = 16) -> DataFrame:
    """Cut tokenized documents into pieces and place them in sequences of at most ``length`` tokens.

    ``ranks_path`` names the tokenizer's rank file; its JSON file lies beside it under the same name.

    Every document ends with ``end_id``; a null or empty text has that id only.  Returned for
    each piece: the document's id, ``start`` (tokens of the document before it), ``doc_tokens``,
    ``ids`` (little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` there.  Together the
    pieces hold every token once.  A sequence lacks fewer than ``least_piece`` tokens, but
    for the last few, whose lengths are powers of two.  Repeated rows are packed as
    separate documents.  The ids of documents must be whole numbers.
    """
    spark = docs.sparkSession
    store = Lakehouse.create(spark, "packing")
    shape = (length, open_windows, least_piece)
    schema = "id long, start long, doc_tokens long, ids binary, sequence_id long, offset long, open boolean"

    def saved(df: DataFrame, turn: int) -> DataFrame:
        df.write.option("compression", "zstd").parquet(store.path(f"round-{turn}"))
        return store.load(f"round-{turn}")

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    tasks, turn = max(1, texts.rdd.getNumPartitions()), 0
    packed = saved(texts.mapInArrow(_document_packer(ranks_path, end_id, shape), schema), turn)
    done = packed.where("NOT open")
    while True:
        tasks, turn = -(-tasks // _FAN_IN), turn + 1
        left = packed.where("open").select("id", "start", "doc_tokens", "ids").repartition(tasks, "id")
        packed = saved(left.sortWithinPartitions("id", "start").mapInArrow(_leftover_packer(shape, turn, tasks == 1), schema), turn)
        done = done.union(packed.where("NOT open"))
        if tasks == 1:
            return done.drop("open").withColumnRenamed("id", id_column)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    pieces = pack_documents(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
