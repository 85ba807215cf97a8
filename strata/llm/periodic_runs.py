"""Passages that repeat themselves: the same words over and over, at a fixed distance.

Words that go on with period ``p`` match the words ``p`` places later.  Such a match that
can't be extended to either side is a maximal pair, and its two ends tell start, end and
period of the run.  Maximal pairs are read off the tree of longest common prefixes, built
bottom-up from the sorted suffixes of a text: places that meet in an interval of the tree
agree in exactly its prefix, and can't be extended to the left if their left words differ.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.texts import NOT_SPACE, find_words, mixed, slices, text_bytes, word_hashes

#: A run has at least so many words, and so many periods.
RUN_WORDS, RUN_PERIODS = 6, 4

#: The shortest match between a run and itself one period later: with period 1, all words but one.
SHORTEST_MATCH = RUN_WORDS - 1


def repeated_stretches(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words in matches of at least ``SHORTEST_MATCH`` words, and where a stretch of them ends.

    Most texts have few such matches, so little is left to sort.
    """
    if len(words) < SHORTEST_MATCH:
        return np.empty(0, int), np.empty(0, bool)
    n = len(words) - SHORTEST_MATCH + 1
    grams = np.zeros(n, np.uint64)
    for k in range(SHORTEST_MATCH):
        grams = mixed(grams + words[k:k + n])
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    begins = np.zeros(len(words) + 1, np.int64)
    begins[order[1:][same]] = begins[order[:-1][same]] = 1
    opened = np.cumsum(begins)
    covered = opened[:-1] - np.concatenate([np.zeros(SHORTEST_MATCH, np.int64), opened[:-1]])[:len(words)] > 0
    places = np.flatnonzero(covered)
    # A stretch ends before a gap, and where no match reaches from one word to the next.
    crosses = opened[places] - np.where(places >= SHORTEST_MATCH - 1, opened[places - SHORTEST_MATCH + 1], 0) > 0
    return places, ~crosses


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a sequence whose last word is unique, and how many words each suffix shares with the one before it.

    Suffixes are ranked by their first 1, 2, 4 … words until all ranks differ.
    """
    n = len(words)
    levels = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while levels[-1].max(initial=-1) < n - 1:
        ranks, length = levels[-1], 1 << (len(levels) - 1)
        keys = ranks * (n + 1)
        keys[:n - length] += ranks[length:] + 1
        levels.append(np.unique(keys, return_inverse=True)[1].astype(np.int64))
    order = np.argsort(levels[-1])
    shared = np.zeros(n, np.int64)
    one, other = order[:-1].copy(), order[1:].copy()
    for level in reversed(range(len(levels))):
        ranks = levels[level]
        equal = ranks[one] == ranks[other]
        one[equal] += 1 << level
        other[equal] += 1 << level
    shared[1:] = one - order[:-1]
    return order, shared


def maximal_pairs(places: list[int], shared: list[int], left: dict[int, int] | list[int]) -> Iterator[tuple[int, int, int]]:
    """``(place, later place, common words)`` of neighbouring places that match as far as a run with this distance does.

    ``places`` are in suffix order, ``shared`` has the words that each has in common with the next one, and ``left`` the word
    before each place.  Intervals of the tree hold their places in order of the text, with their left words as classes.
    When two intervals meet, each place of the smaller one is compared with its neighbours in the larger one: places that
    lie between two ends of a run with its smallest period would make that period smaller, so there are none.
    """
    waiting: list[tuple[int, list[int]]] = []
    for place, common in zip(places, shared):
        interval = [place]
        while waiting and waiting[-1][0] >= common:
            prefix, larger = waiting.pop()
            if len(larger) < len(interval):
                larger, interval = interval, larger
            for i in interval:
                at = bisect_left(larger, i)
                if at and (RUN_PERIODS - 1) * (i - larger[at - 1]) <= prefix and left[larger[at - 1]] != left[i]:
                    yield larger[at - 1], i, prefix
                if at < len(larger) and (RUN_PERIODS - 1) * (larger[at] - i) <= prefix and left[larger[at]] != left[i]:
                    yield i, larger[at], prefix
            if len(interval) == 1:
                larger.insert(bisect_left(larger, interval[0]), interval[0])
            else:
                larger += interval
                larger.sort()
            interval = larger
        if common >= SHORTEST_MATCH:
            waiting.append((common, interval))


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of all runs of several texts, by start, then period.

    ``words`` has a hash for each word, and ``first`` the number of words before each text, with a last total.
    """
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    words = mixed(words + text * np.uint64(0x9E3779B97F4A7C15))  # no word equals one of another text
    places, ends = repeated_stretches(words)
    if not len(places):
        return np.empty((0, 3), np.int64)
    # Stretches are laid end to end, with a unique word after each.
    at = np.arange(len(places)) + np.cumsum(ends) - ends
    known, number = np.unique(words[places], return_inverse=True)
    joined = len(known) + np.arange(len(places) + ends.sum())
    joined[at] = number
    origin = np.full(len(joined), -1)
    origin[at] = places
    order, shared = sorted_suffixes(joined)
    shared = np.append(shared[1:], 0)
    # Places that share too little with both neighbours in this order are in no match.
    in_match = (shared >= SHORTEST_MATCH) | (np.append(0, shared[:-1]) >= SHORTEST_MATCH)
    order, shared = origin[order[in_match]], shared[in_match]
    left = np.zeros(len(words), np.uint64)
    left[1:] = words[:-1]
    left[first[:-1][np.diff(first) > 0]] = 0
    left = dict(zip(order.tolist(), left[order].tolist()))
    periods: dict[tuple[int, int], int] = {}
    for place, later, common in maximal_pairs(order.tolist(), shared.tolist(), left):
        run, period = (place, common + later - place), later - place
        periods[run] = min(period, periods.get(run, period))
    found = np.array([(*run, period) for run, period in periods.items()], np.int64).reshape(-1, 3)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Texts of the given words, with one space between them."""
    sizes, spaces = ends - starts, np.ones(len(starts), np.int64)
    spaces[first[:-1][np.diff(first) > 0]] = 0
    until = np.concatenate([[0], np.cumsum(sizes + spaces)])
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    joined = np.full(until[-1], 0x20, np.uint8)
    joined[np.repeat(until[1:] - sizes, sizes) + inner] = data[np.repeat(starts, sizes) + inner]
    return pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(until[first].astype(np.int32)), pa.py_buffer(joined)])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        for i, j in slices(bounds):
            part = data[bounds[i]:bounds[j]]
            starts, ends, first = find_words(part, bounds[i:j + 1] - bounds[i], NOT_SPACE)
            runs = find_runs(word_hashes(part, starts, ends), first)
            start, length, period = runs.T
            steps = np.zeros(len(starts) + 1, np.int64)
            np.add.at(steps, start + period, 1)
            np.add.at(steps, start + length, -1)
            kept = np.cumsum(steps[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(kept)])
            of_text = np.searchsorted(first, start, "right") - 1
            rows = pa.StructArray.from_arrays([start - first[of_text], length, period], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(np.searchsorted(start, first).astype(np.int32), rows),
                 _joined_words(part, starts[kept], ends[kept], before[first])], ["id", "runs", "collapsed"])


def periodic_runs(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``runs`` (start, length and period in words, by start) and ``collapsed`` of each document, beside its id.

    A run is a stretch of at least six words and four periods that no neighbouring word continues; its period is the smallest
    one.  ``collapsed`` has the words, one space apart, without those that only repeat the first period of a run.

    Words are split at white space.  Null, empty and blank texts have no runs and collapse to an empty text.  Repeated
    rows are treated each by themselves.  A text is sorted as a whole, in memory that grows with its length.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _collapse, f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string").withColumnRenamed("id", id_column)


def run_report(docs: DataFrame) -> DataFrame:
    """Number and digest of each document's runs, the one that repeats most often, and a digest of the collapsed text."""
    most = F.reduce("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return periodic_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
