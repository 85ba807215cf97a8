"""Finding benchmark passages in a corpus with one Aho-Corasick automaton.

Texts are normalised to lower-case words with one space between them.  The
automaton holds every window of words of the benchmark, so one pass over a
text finds all of them, however many there are.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.texts import LOWER, WORD_BYTES, find_words
from strata.workspace import read_table

#: Lower-cases A-Z and turns everything that is no letter, digit or character beyond ASCII into a space.
_NORMAL = np.where(WORD_BYTES[LOWER], LOWER, 0x20).astype(np.uint8).tobytes()

#: Bytes of benchmark text that one automaton holds (it takes some hundred times as much memory at most).
AUTOMATON_BYTES = 1 << 20


def _automaton(items: list[tuple[object, str]], window: int) -> ahocorasick.Automaton:
    """Windows of words, each with its number of words and the items that have it."""
    owners = defaultdict(set)
    for item, text in items:
        words = text.encode().translate(_NORMAL).split()
        for k in range(max(1, len(words) - window + 1) if words else 0):
            owners[b" ".join([b"", *words[k:k + window], b""])].add(item)
    automaton = ahocorasick.Automaton()
    for phrase, items_of in owners.items():
        automaton.add_word(phrase.decode("latin-1"), (phrase.count(b" ") - 1, tuple(items_of)))
    automaton.make_automaton()
    return automaton


def _spans(raw: bytes, hit: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and words of each run of hit words, in characters of the original text."""
    data = np.frombuffer(raw, np.uint8)
    starts, ends, _ = find_words(LOWER[data], np.array([0, len(data)]), WORD_BYTES)
    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    return [(int(characters[starts[a]]), int(characters[ends[b - 1]]), int(b - a)) for a, b in edges.reshape(-1, 2)]


def _groups(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's items in groups of ``AUTOMATON_BYTES`` (or one longer item), one group after the other."""
    group, size = [], 0
    for item, text in benchmark.where("text != ''").toLocalIterator():
        if group and size + len(text.encode()) > AUTOMATON_BYTES:
            yield group
            group, size = [], 0
        group.append((item, text))
        size += len(text.encode())
    yield group


def _scanner(items: list[tuple[object, str]], window: int, item_type: pa.DataType, last: bool):
    hits_type = pa.list_(pa.int64())
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(items, window)
        for batch in batches:
            ids, texts, *before = batch.columns
            n_words, hits, spans, found = [], [], [], []
            for text, old_hits, old_items in zip(texts, *before):
                raw = (text.as_py() or "").encode()
                words = raw.translate(_NORMAL).split()
                normal = b" ".join([b"", *words, b""]).decode("latin-1")
                matches = list(automaton.iter(normal)) if len(automaton) and words else []
                own, hit = set(old_items.as_py()), np.zeros(len(words), bool)
                hit[old_hits.as_py()] = True
                if matches:
                    blanks = np.flatnonzero(np.frombuffer(normal.encode("latin-1"), np.uint8) == 0x20)
                    for end, (size, items_of) in matches:
                        at = int(np.searchsorted(blanks, end))
                        hit[at - size:at] = True
                        own.update(items_of)
                n_words.append(len(words))
                hits.append(np.flatnonzero(hit))
                spans.append([dict(zip(("start", "end", "words"), s)) for s in _spans(raw, hit)] if last and hit.any() else [])
                found.append(sorted(own))
            found = pa.array(found, pa.list_(item_type))
            if last:
                yield pa.RecordBatch.from_arrays([ids, pa.array(n_words, pa.int64()), pa.array(spans, spans_type), found],
                                                 names=["id", "n_words", "spans", "items"])
            else:
                yield pa.RecordBatch.from_arrays([ids, texts, pa.array(hits, hits_type), found],
                                                 names=["id", "text", "hits", "items"])

    return scan


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", window: int = 10) -> DataFrame:
    """Where each document repeats ``window`` consecutive words of a benchmark item.

    Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    lower case.  An item of fewer words, but not none, must occur whole.
    Returned beside the id: ``n_words``, ``spans`` (``start`` and ``end`` in characters of
    the original text and ``words``, for each run of words inside any match) and
    ``items`` (sorted ids of the items found).

    A null or empty text has no words, and an item with a null id or without words is
    never found.  Repeated rows are reported one by one.  A benchmark beyond
    ``AUTOMATON_BYTES`` is scanned for in several passes.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("item IS NOT NULL")
    kinds = {name: field.dataType.simpleString() for name, field in (
        ("id", docs.schema[id_column]), ("item", items.schema["item"]))}
    item_type = to_arrow_type(items.schema["item"].dataType)
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.expr("cast(array() AS array<bigint>)").alias("hits"),
                        F.expr(f"cast(array() AS array<{kinds['item']}>)").alias("items"))
    groups = _groups(items)
    group = next(groups)
    for following in groups:
        found = found.mapInArrow(_scanner(group, window, item_type, False),
                                 f"id {kinds['id']}, text string, hits array<bigint>, items array<{kinds['item']}>")
        group = following
    found = found.mapInArrow(
        _scanner(group, window, item_type, True), f"id {kinds['id']}, n_words bigint, "
        f"spans array<struct<start: bigint, end: bigint, words: bigint>>, items array<{kinds['item']}>")
    return found.withColumnRenamed("id", id_column)


def run_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and a digest of the items found."""
    found = benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
