"""Change data capture: apply a keyed change feed as SCD type 1 or type 2.

A change event has a key, a payload, an operation and a sequence.  The
sequence orders a key's events whatever order they arrive in: late, repeated
and out-of-order events give the same result.  On a sequence tie a delete
wins; remaining ties between different payloads are broken by the payload
itself, so the choice is deterministic.

Type 1 keeps, per key, the event with the greatest sequence — a grouped
``max`` over a struct that starts with the sequence, which Spark combines on
the map side — and drops the key when that event is a delete.  Keeping the
delete as a tombstone until read is what makes incremental application
order-independent: a late update older than a delete never revives the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.changes import Clause, merge_conditional


@dataclass(frozen=True)
class ChangeFeed:
    """How to read a change feed: key, sequence columns, payload and delete marker."""

    keys: Sequence[str]
    sequence: Sequence[str]
    payload: Sequence[str]
    operation: str = "operation"
    delete_value: str = "DELETE"
    extra: Sequence[str] = field(default_factory=tuple)

    def is_delete(self) -> Column:
        return F.coalesce(F.col(self.operation) == F.lit(self.delete_value), F.lit(False))

    def order(self) -> list[Column]:
        """The ordering struct's leading fields: sequence, then deletes last."""
        return [F.col(c) for c in self.sequence] + [self.is_delete().alias("__is_delete")]


def latest_events(events: DataFrame, feed: ChangeFeed, rank: Sequence[str] = ()) -> DataFrame:
    """Per key, the deciding event (greatest ``rank`` columns, then sequence),
    deletes included, flagged by ``__is_delete``.

    ``rank`` columns, when given, outrank the sequence (for example the epoch
    that a restore starts).
    """
    seq = list(feed.sequence)
    carried = [c for c in dict.fromkeys(list(feed.payload) + list(feed.extra)) if c not in feed.keys and c not in seq]
    packed = F.struct(*[F.col(c).alias(f"__rank{i}") for i, c in enumerate(rank)], *feed.order(),
                      *[F.col(c) for c in carried])
    best = events.groupBy(*feed.keys).agg(F.max(packed).alias("__best"))
    return best.select(*feed.keys, *[F.col("__best")[c].alias(c) for c in seq + carried],
                       F.col("__best")["__is_delete"].alias("__is_delete"))


def scd1(events: DataFrame, feed: ChangeFeed, rank: Sequence[str] = ()) -> DataFrame:
    """Current rows: the deciding event per key, unless it is a delete."""
    return latest_events(events, feed, rank).filter(~F.col("__is_delete")).drop("__is_delete")


def scd2(events: DataFrame, feed: ChangeFeed, time_column: str, start: str = "__START_AT",
         end: str = "__END_AT", current: str = "__CURRENT", bucket_seconds: int | None = 3600) -> DataFrame:
    """One row per version: each non-delete event with its validity interval.

    Identical repeated events count once.  A version starts at its event's
    ``time_column`` and ends at the next event of the key, of any operation
    (half-open); the last version is current.  Deletes give no row but close
    the version before them.

    The next event is found in two levels so that a key with very many
    events is not handled by one task: within each (key, time bucket) by a
    window, and for the last event of a bucket from a small per-bucket
    summary (the first time of the key's next non-empty bucket).  Buckets
    follow ``time_column``, which must lead the sequence.
    """
    keys = list(feed.keys)
    identity = keys + list(feed.payload) + [feed.operation] + list(feed.sequence)
    uniq = events.dropDuplicates(list(dict.fromkeys(identity)))
    order = [F.col(c) for c in feed.sequence] + [feed.is_delete()] + [F.col(c) for c in feed.payload]
    if bucket_seconds is None or feed.sequence[0] != time_column:
        x = uniq.withColumn("__next", F.lead(time_column).over(Window.partitionBy(*keys).orderBy(*order)))
    else:
        if isinstance(uniq.schema[time_column].dataType, (T.TimestampType, T.TimestampNTZType)):
            seconds = F.unix_micros(F.col(time_column).cast("timestamp")) / F.lit(1_000_000)
        else:
            seconds = F.col(time_column).cast("double")
        bucket = F.floor(seconds / F.lit(bucket_seconds))
        x = uniq.withColumn("__b", bucket)
        x = x.withColumn("__in", F.lead(time_column).over(Window.partitionBy(*keys, "__b").orderBy(*order)))
        firsts = x.groupBy(*keys, "__b").agg(F.min(time_column).alias("__first"))
        # One row per key and bucket.
        nxt = firsts.select(*[F.col(k).alias(f"__k_{k}") for k in keys], F.col("__b").alias("__kb"),
                            F.lead("__first").over(Window.partitionBy(*keys).orderBy("__b")).alias("__nb"))
        cond = [x[k].eqNullSafe(nxt[f"__k_{k}"]) for k in keys] + [x["__b"].eqNullSafe(nxt["__kb"])]
        x = x.join(nxt, cond, "left").withColumn("__next", F.coalesce("__in", "__nb"))
    out = (x.filter(~feed.is_delete())
           .select(*keys, *feed.payload, F.col(time_column).alias(start), F.col("__next").alias(end)))
    return out.withColumn(current, F.col(end).isNull())


def merge_changes(target: DataFrame, source: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Apply one change per key from ``source`` to ``target`` (which carries the sequence).

    First true clause wins: matched, source delete and newer → delete;
    matched and newer → replace payload and sequence; matched otherwise →
    no change; not matched and not a delete → insert; not matched delete →
    nothing.
    """
    seq = list(feed.sequence)

    def newer() -> Column:
        # Lexicographic comparison of the sequence columns.
        cond = None
        for i in range(len(seq) - 1, -1, -1):
            gt = F.col(f"s_{seq[i]}") > F.col(f"t_{seq[i]}")
            if cond is None:
                cond = gt
            else:
                cond = gt | ((F.col(f"s_{seq[i]}") == F.col(f"t_{seq[i]}")) & cond)
        return cond

    src_delete = F.coalesce(F.col(f"s_{feed.operation}") == F.lit(feed.delete_value), F.lit(False))
    tgt = target.withColumn(feed.operation, F.lit(None).cast("string"))
    clauses = [Clause("matched", "delete", src_delete & newer()),
               Clause("matched", "update", newer()),
               Clause("matched", "ignore"),
               Clause("not_matched", "insert", ~src_delete),
               Clause("not_matched", "ignore")]
    merged = merge_conditional(tgt, source.select(*tgt.columns), list(feed.keys), clauses)
    return merged.drop(feed.operation)
