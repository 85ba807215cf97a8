"""Table changes, merges and change-data capture on small hand-made rows."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from strata.operators.cdc import ChangeFeed, latest_events, merge_changes, scd1, scd2
from strata.operators.dedup import latest_per_key

PERSONS = [(1, "Ana", 18), (2, "Bob", 25), (3, "Alice", 30), (4, "Dan", None), (5, "Eve", 41), (6, "Fay", 52)]


def test_latest_per_key_collapses_copies_and_picks_greatest(spark):
    rows = [("d1", 1, "old"), ("d1", 3, "new"), ("d1", 3, "new"), ("d2", 2, None)]
    rows += [("hot", i, "x") for i in range(50)]
    df = spark.createDataFrame(rows, "k string, w int, v string")
    got = {r["k"]: (r["w"], r["v"]) for r in latest_per_key(df, ["k"], ["w"]).collect()}
    assert got == {"d1": (3, "new"), "d2": (2, None), "hot": (49, "x")}


FEED = ChangeFeed(keys=("id",), sequence=("seq",), payload=("name",))
EVENTS = [
    ("1", "INSERT", 1, "a"), ("1", "UPDATE", 5, "a2"),
    ("2", "INSERT", 1, "b"), ("2", "DELETE", 4, None), ("2", "UPDATE", 3, "late"),  # late update older than delete
    ("3", "INSERT", 1, "c"), ("3", "DELETE", 2, None), ("3", "INSERT", 6, "c2"),  # re-insert after delete
    ("4", "UPDATE", 7, "tie"), ("4", "DELETE", 7, None),  # a delete wins a tie
    ("5", "INSERT", 2, "e"), ("5", "INSERT", 2, "e"),  # exact repeat
]
SCHEMA = "id string, operation string, seq int, name string"


def test_scd1_rules(spark):
    got = {r["id"]: r["name"] for r in scd1(spark.createDataFrame(EVENTS, SCHEMA), FEED).collect()}
    assert got == {"1": "a2", "3": "c2", "5": "e"}


def test_scd1_does_not_depend_on_arrival_order_or_batches(spark):
    want = rows_of(scd1(spark.createDataFrame(EVENTS, SCHEMA), FEED))
    for perm in itertools.islice(itertools.permutations(range(len(EVENTS))), 0, 400, 97):
        shuffled = [EVENTS[i] for i in perm]
        # State after the first batch keeps deletes as tombstones; the second batch applies on top.
        state = latest_events(spark.createDataFrame(shuffled[:5], SCHEMA), FEED).select(
            "id", F.when(F.col("__is_delete"), "DELETE").otherwise("UPSERT").alias("operation"), "seq", "name")
        second = spark.createDataFrame(shuffled[5:], SCHEMA).unionByName(state)
        assert rows_of(scd1(second, FEED)) == want


def test_scd2_intervals(spark):
    hist = scd2(spark.createDataFrame(EVENTS, SCHEMA), FEED, "seq", start="start", end="end", current="cur")
    got = sorted((r["id"], r["name"], r["start"], r["end"], r["cur"]) for r in hist.collect())
    assert ("1", "a", 1, 5, False) in got and ("1", "a2", 5, None, True) in got
    assert ("2", "late", 3, 4, False) in got
    assert ("3", "c", 1, 2, False) in got and ("3", "c2", 6, None, True) in got
    assert ("4", "tie", 7, 7, False) in got
    assert [g for g in got if g[0] == "5"] == [("5", "e", 2, None, True)]


def test_merge_changes_ignores_older_events_and_forgets_deletes(spark):
    target = spark.createDataFrame([("1", 5, "a"), ("2", 5, "b")], "id string, seq int, name string")
    source = spark.createDataFrame([("1", "UPSERT", 3, "old"), ("2", "DELETE", 9, None), ("3", "DELETE", 1, None),
                                    ("4", "UPSERT", 2, "d")], "id string, operation string, seq int, name string")
    got = {r["id"]: r["name"] for r in merge_changes(target, source, FEED).collect()}
    assert got == {"1": "a", "4": "d"}


def test_scd2_successors_across_time_buckets_match_one_window(spark):
    # One hot key with events spread over many hours, plus a sparse key.
    rows = [("hot", "UPDATE" if i % 7 else "DELETE", i * 1733, f"v{i}") for i in range(300)]
    rows += [("cold", "INSERT", 5, "a"), ("cold", "UPDATE", 90000, "b")]
    events = spark.createDataFrame(rows, "id string, operation string, seq int, name string")
    split = scd2(events, FEED, "seq", bucket_seconds=3600)
    whole = scd2(events, FEED, "seq", bucket_seconds=None)
    assert rows_of(split) == rows_of(whole)
    assert split.filter(F.col("__CURRENT")).count() == 2
