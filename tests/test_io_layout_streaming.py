"""Sources, tables, layout jobs and streaming ingestion on small files the tests write."""

from __future__ import annotations

import json
import os
import tempfile
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import rows_of
from strata.operators.layout import compacted, file_count, file_stats, range_overlap, zordered
from strata.operators.reshape import approx_profile, numeric_profile, pivot_sum, text_column_profile, unpivot
from strata.functions.sql_functions import register_delay_functions, register_python_delay_level
from strata.sinks.tables import SchemaMismatchError, TableSpace, publish_temp_view
from strata.streaming.ingest import BronzeIngest, ResetRefused, run_to_table
from strata.workspace import Lakehouse, new_run_dir, shared_root


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="strata-io-")


def write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_table_space_replace_append_and_views(spark):
    space = TableSpace(spark, new_run_dir(spark, "tables-test"))
    t = space.create("t", spark.createDataFrame([(1, "a")], "id int, v string"))
    space.create_view("v", f"SELECT * FROM {space.name('t')} WHERE id = 2")
    assert space.table("v").count() == 0
    space.replace("t", t.union(spark.createDataFrame([(2, "b")], "id int, v string")))
    assert space.table("v").count() == 1
    wider = spark.createDataFrame([(3, "c", "x")], "id int, v string, extra string")
    with pytest.raises(SchemaMismatchError):
        space.append("t", wider)
    assert space.table("t").count() == 2
    out = space.append("t", wider, merge_schema=True)
    assert out.columns == ["id", "v", "extra"] and out.filter(F.col("extra").isNull()).count() == 2


def test_file_stats_compaction_and_zorder(spark):
    space = TableSpace(spark, new_run_dir(spark, "layout-test"))
    rows = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), ((F.col("id") * 7919) % 1000).alias("b"),
                                       F.col("id"))
    table = space.create("t", rows.repartition(20))
    stats = file_stats(table).collect()
    assert len(stats) == 20 and sum(r["num_rows"] for r in stats) == 5000
    assert all(os.path.getsize(r["file_path"]) == r["size_bytes"] for r in stats)
    small = space.replace("t", compacted(space.table("t"), 4))
    assert file_stats(small).count() <= 4 and rows_of(small) == rows_of(rows)
    z = space.replace("t", zordered(space.table("t"), ["a", "b"], 8))
    assert rows_of(z) == rows_of(rows)

    def spread(df, col):
        r = range_overlap(df, col).agg(F.avg(F.col("max_value") - F.col("min_value"))).first()[0]
        return r

    before = space.create("before", rows.repartition(8))
    assert spread(z, "a") < spread(before, "a") and spread(z, "b") < spread(before, "b")


def test_profiles_match_numpy(spark):
    values = [float(v) for v in np.random.default_rng(7).integers(-50, 500, 2001)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    r = numeric_profile(df, ["x"]).first()
    arr = np.array([v for v in values if v is not None])
    assert r["count"] == len(arr)
    assert r["p25"] == pytest.approx(np.quantile(arr, 0.25)) and r["p75"] == pytest.approx(np.quantile(arr, 0.75))
    assert r["stddev"] == pytest.approx(arr.std(ddof=1))
    a = approx_profile(df, ["x"], relative_error=0.01).first()
    srt = np.sort(arr)
    for q, got in ((0.25, a["p25"]), (0.5, a["p50"]), (0.75, a["p75"])):
        ranks = np.nonzero(srt == got)[0]
        assert got in srt and np.min(np.abs(ranks - q * (len(arr) - 1))) <= 0.01 * len(arr)


def test_text_profile_pivot_unpivot(spark):
    df = spark.createDataFrame([("1", "a", 2.0), ("", "a", None), (None, "b", 5.0), ("x", "b", 1.0)],
                               "n string, k string, v double")
    prof = {r["column_name"]: tuple(r)[1:] for r in text_column_profile(df, ["n", "k"], ["n"]).collect()}
    assert prof == {"n": (1, 1, 1), "k": (0, 0, None)}
    wide = pivot_sum(df, ["k"], "n", "v", values=["1", "x", "z"], names=["one", "ex", "zed"])
    assert {r["k"]: tuple(r)[1:] for r in wide.collect()} == {"a": (2.0, None, None), "b": (None, 1.0, None)}
    long = unpivot(wide, ["k"], ["one", "ex", "zed"], "label", "amount")
    assert long.count() == 6 and long.filter(F.col("amount").isNull()).count() == 4


def test_bronze_ingest_is_exactly_once(spark, folder):
    landing = f"{folder}/landing"
    os.makedirs(landing)
    lake = Lakehouse.create(spark, "ingest-test")
    ingest = BronzeIngest(spark, landing, lake.path("bronze"), lake.path("_ckpt"), file_glob="*.json")
    write(f"{landing}/f1.json", '{"id": 1, "v": "a"}\n{"id": 1, "v": "a"}\n')
    assert ingest.run() == 2
    assert ingest.run() == 0
    write(f"{landing}/f2.json", '{"id": 2, "v": "b"}\n')
    write(f"{landing}/notes.txt", "not data")
    restarted = BronzeIngest(spark, landing, lake.path("bronze"), lake.path("_ckpt"), file_glob="*.json")
    assert restarted.run() == 1
    got = sorted((r["id"], r["source_file"]) for r in restarted.table().collect())
    assert got == [(1, "f1.json"), (1, "f1.json"), (2, "f2.json")]
    with pytest.raises(ResetRefused):
        restarted.reset()


def test_insert_by_position_managed_tables_and_temp_views(spark):
    space = TableSpace(spark, new_run_dir(spark, "insert-test"))
    space.create("m", spark.createDataFrame([(1, "a")], "id int, v string"), external=False)
    space.insert("m", spark.createDataFrame([(2, "b")], "other int, names string"))
    space.insert("m", spark.createDataFrame([(2, "b")], "other int, names string"))
    assert space.table("m").count() == 3
    assert space.insert("m", spark.createDataFrame([(9, "z")], "x int, y string"), overwrite=True).count() == 1
    widened = space.add_columns("m", {"note": "string"})
    assert widened.columns == ["id", "v", "note"] and widened.first()["note"] is None
    name = publish_temp_view(widened, "shared_m", shared=True)
    assert spark.newSession().table(name).count() == 1


def test_interval_trigger_stops_and_resumes(spark, folder):
    lake = Lakehouse.create(spark, "trigger-test")
    spark.range(10).write.parquet(f"{folder}/src/1")
    stream = spark.readStream.schema("id bigint").parquet(f"{folder}/src/*")
    first = run_to_table(stream, lake.path("t"), lake.path("_c"), every="1 second", run_seconds=2)
    spark.range(10, 15).write.parquet(f"{folder}/src/2")
    assert first + run_to_table(stream, lake.path("t"), lake.path("_c")) == 15
    assert sorted(r[0] for r in spark.read.parquet(lake.path("t")).collect()) == list(range(15))


def test_python_delay_function_matches_sql_function(spark):
    register_python_delay_level(spark)
    register_delay_functions(spark, {})
    df = spark.createDataFrame([(d,) for d in (-3, 0, 1, 30, 31, 120, 121, None)], "d int")
    df.createOrReplaceTempView("delays")
    got = spark.sql("SELECT d, py_delay_level(d) AS p, delay_level(d) AS s FROM delays").collect()
    assert all(r["p"] == r["s"] for r in got)


def test_ingest_keeps_what_does_not_fit(spark, folder):
    landing = f"{folder}/rescue"
    os.makedirs(landing)
    # Made-up order lines: a number written as text, an extra member, a truncated line.
    write(f"{landing}/a.json", '{"id": 1, "v": "x", "n": {"a": true}}\n{"id": "2", "v": "y", "extra": 5}\n'
                               '{"id": 3, "v": \n\n')
    lake = Lakehouse.create(spark, "rescue-test")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType()),
                           T.StructField("n", T.StructType([T.StructField("a", T.BooleanType())]))])
    ingest = BronzeIngest(spark, landing, lake.path("bronze"), lake.path("_c"), schema=schema, rescue=True)
    ingest.run()
    assert ingest.table().count() == 3
    rows = {r["v"]: r for r in ingest.table().collect()}
    assert rows["x"]["id"] == 1 and rows["x"]["n"]["a"] is True and rows["x"]["_rescued_data"] is None
    assert rows["y"]["id"] is None and json.loads(rows["y"]["_rescued_data"]) == {"id": "2", "extra": 5}
    assert rows[None]["_rescued_data"] == '{"id": 3, "v": '


def test_zorder_of_skewed_values_and_file_counts(spark):
    """A tenth of the rows share one product, and identifiers lie far apart."""
    space, k = TableSpace(spark, new_run_dir(spark, "zorder-skew")), F.col("id")
    rows = spark.range(8000).select(F.when(k % 10 == 0, 0).otherwise((k * 31 % 40) * (1 << 33) + k % 7).alias("a"), (k * 7919 % 8000).alias("b"))
    before = space.create("t", rows.repartition(16))
    after = space.create("z", zordered(before, ["a", "b"], 16))
    width = lambda table, c: range_overlap(table, c).agg(F.avg(F.col("max_value") - F.col("min_value"))).first()[0]
    assert rows_of(after) == rows_of(rows)
    assert width(after, "a") < 0.6 * width(before, "a") and width(after, "b") < 0.6 * width(before, "b")
    size = sum(r["size_bytes"] for r in file_stats(after).collect())
    assert file_count(after, file_bytes=size // 20) in (20, 21) and file_count(after) == 8


def test_replace_with_new_columns_keeps_the_table_entry(spark):
    space = TableSpace(spark, new_run_dir(spark, "widen-test"))
    space.create("t", spark.createDataFrame([(1, "a")], "id int, v string"))
    wider = space.replace("t", spark.createDataFrame([(2, "b", 3.5)], "id int, v string, extra double"))
    assert wider.columns == ["id", "v", "extra"] and [tuple(r) for r in wider.collect()] == [(2, "b", 3.5)]
    narrower = space.replace("t", spark.createDataFrame([("c",)], "v string"))
    assert narrower.columns == ["v"] and narrower.count() == 1


def test_members_that_first_appear_later_are_kept(spark, folder):
    landing = f"{folder}/later"
    os.makedirs(landing)
    lake = Lakehouse.create(spark, "later-test")
    ingest = BronzeIngest(spark, landing, lake.path("bronze"), lake.path("_c"))
    # Made-up lines: the second file has a new member and a number written as text.
    for name, line in (("a", '{"id": 1, "v": "x"}'), ("b", '{"id": "2", "v": "y", "colour": "red"}')):
        write(f"{landing}/{name}.json", line + "\n")
        ingest.run()
    rows = {r["v"]: r for r in ingest.table().collect()}
    assert rows["x"]["id"] == 1 and json.loads(rows["y"]["_rescued_data"]) == {"id": "2", "colour": "red"}


def test_a_cluster_needs_a_shared_folder():
    """A cluster whose warehouse lies on a local disk has no folder to share; this one is made up."""
    spark = mock.MagicMock()
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.getConf.return_value.get.return_value = None
    spark.sparkContext.master = "spark://somewhere:7077"
    spark.sparkContext._jvm.org.apache.hadoop.fs.Path.return_value.getFileSystem.return_value.getScheme.return_value = "file"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(spark)
