"""Incremental, exactly-once ingestion of landed files and table appends.

A bronze table is the Parquet output of a Structured Streaming query whose
progress lives in a checkpoint.  Each run processes whatever arrived since
the last one (``trigger(availableNow=True)``) and stops, so a job can run on
a schedule, be stopped at any point and resume without loading a file twice
or skipping one; a run with nothing new adds nothing.  The file sink commits
each micro-batch atomically through its metadata log, so readers never see a
partly written batch.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.types import StructType

from strata.functions.json import fields_of_members, members, rescued_from_members
from strata.workspace import committed_batches, path_exists


class ResetRefused(RuntimeError):
    """Raised when a full reset of a protected bronze table is requested."""


class _CommittedRows(StreamingQueryListener):
    """Input rows per committed micro-batch of one query, however many there are."""

    def __init__(self):
        self.batches: dict[str, dict[int, int]] = {}
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        self.batches.setdefault(str(event.runId), {})

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self.batches.setdefault(str(progress.runId), {})[progress.batchId] = progress.numInputRows

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def remembered_schema(spark: SparkSession, landing_dir: str, schema_location: str, fmt: str = "json",
                      file_glob: str | None = None) -> StructType:
    """The schema saved at ``schema_location``; inferred from the landed files
    and saved there on first use, so later runs read new files the same way."""
    if path_exists(spark, schema_location):
        text = spark.read.text(schema_location).first()[0]
        return StructType.fromJson(json.loads(text))
    reader = spark.read.format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    schema = reader.load(landing_dir).schema
    spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.text(schema_location)
    return schema


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType, fmt: str = "json",
                   file_glob: str | None = None, max_files_per_trigger: int | None = None,
                   options: dict | None = None, rescue: bool = False) -> DataFrame:
    """New files of a landing folder as a stream, with ``source_file`` (the file's name).

    With ``rescue`` (JSON lines only) each line is parsed strictly against the
    schema and whatever does not fit — unknown members, values of the wrong
    type, lines that are not complete objects — is kept as JSON text in
    ``_rescued_data`` instead of being lost.
    """
    if rescue:
        if fmt != "json":
            raise ValueError("rescued data is kept for JSON-lines landing files")
        reader = spark.readStream.format("text")
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        lines = reader.load(landing_dir).filter(F.trim("value") != F.lit(""))
        parsed = lines.select("value", members("value").alias("__m"), F.col("_metadata.file_name").alias("__f"))
        return parsed.select(*fields_of_members(F.col("__m"), schema),
                             rescued_from_members(F.col("value"), F.col("__m"), schema).alias("_rescued_data"),
                             F.col("__f").alias("source_file"))
    reader = spark.readStream.format(fmt).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(landing_dir).withColumn("source_file", F.col("_metadata.file_name"))


def run_to_table(stream: DataFrame, table_path: str, checkpoint: str, query_name: str | None = None,
                 every: str | None = None, run_seconds: float | None = None) -> int:
    """Append a stream's rows to a Parquet table.

    By default everything available is processed and the query stops.  With
    ``every`` (such as '10 seconds') it runs on that interval for
    ``run_seconds`` and is then stopped wherever it is; a micro-batch cut
    short is not committed, and the checkpoint lets the next run resume and
    redo it.  Returns the number of input rows the run read and committed.
    """
    writer = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    # A query remembers its last progress reports only, so all are counted as they come.
    rows, streams = _CommittedRows(), stream.sparkSession.streams
    streams.addListener(rows)
    try:
        q = writer.start(table_path)
        if every:
            q.awaitTermination(run_seconds or 0)
            q.stop()
        else:
            q.awaitTermination()
        # Reports arrive in order: the one on the query's end is the last.
        if not rows.ended[str(q.runId)].wait(60):
            raise TimeoutError(f"no report on the end of the query that writes {table_path}")
        return sum(rows.batches[str(q.runId)].values())
    finally:
        streams.removeListener(rows)


class BronzeIngest:
    """Load landed files into an append-only bronze table, exactly once.

    Rows get ``processing_time`` (the job's clock at load) and, for file
    sources, ``source_file``.  The schema is declared, or inferred once and
    remembered under the checkpoint.  With ``rescue`` what does not fit the
    schema is kept in ``_rescued_data``; that is the default for JSON lines with a
    remembered schema, so that members which first appear in a later file stay.  A full reset is refused unless the
    table was created with ``reset_allowed``.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str,
                 fmt: str = "json", schema: StructType | None = None, file_glob: str | None = None,
                 reset_allowed: bool = False, max_files_per_trigger: int | None = None, rescue: bool | None = None):
        self.spark = spark
        self.landing_dir = landing_dir
        self.table_path = table_path
        self.checkpoint = checkpoint
        self.fmt = fmt
        self.declared = schema
        self.file_glob = file_glob
        self.reset_allowed = reset_allowed
        self.max_files_per_trigger = max_files_per_trigger
        self.rescue = schema is None and fmt == "json" if rescue is None else rescue

    def schema(self) -> StructType:
        if self.declared is not None:
            return self.declared
        return remembered_schema(self.spark, self.landing_dir, f"{self.checkpoint}/_schema", self.fmt,
                                 self.file_glob)

    def run(self, every: str | None = None, run_seconds: float | None = None) -> int:
        """Load every file that arrived since the last run and stop; or, with
        ``every``, keep loading on that interval for ``run_seconds``.  Returns
        the rows committed."""
        stream = landing_stream(self.spark, self.landing_dir, self.schema(), self.fmt, self.file_glob,
                                self.max_files_per_trigger, rescue=self.rescue)
        cols = [c for c in stream.columns if c != "source_file"]
        stream = stream.select(*cols, F.current_timestamp().alias("processing_time"), "source_file")
        return run_to_table(stream, self.table_path, f"{self.checkpoint}/stream", every=every,
                            run_seconds=run_seconds)

    def reset(self) -> "BronzeIngest":
        """Start over: an ingest that reloads every landed file into a new table.

        Refused for protected tables, whose history may hold files that are
        no longer in the landing folder.  Nothing is deleted; the old table
        and checkpoint stay where they are.
        """
        if not self.reset_allowed:
            raise ResetRefused(f"full reset of {self.table_path} is not allowed")
        tag = uuid.uuid4().hex[:8]
        return BronzeIngest(self.spark, self.landing_dir, f"{self.table_path}-{tag}", f"{self.checkpoint}-{tag}",
                            self.fmt, self.declared, self.file_glob, True, self.max_files_per_trigger, self.rescue)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)


class SchemaChangeRefused(ValueError):
    """Raised when a later file's values don't fit the type that the table has for their column."""


def _widened(known: T.DataType, found: T.DataType, name: str) -> T.DataType:
    """``known`` with the fields that only ``found`` has; the values of all others must fit it."""
    if isinstance(known, StructType) and isinstance(found, StructType):
        types = {f.name: f.dataType for f in found.fields}
        old = [T.StructField(f.name, _widened(f.dataType, types[f.name], f"{name}.{f.name}") if f.name in types else f.dataType)
               for f in known.fields]
        return StructType(old + [T.StructField(f.name, f.dataType) for f in found.fields if f.name not in known.names])
    if isinstance(known, T.ArrayType) and isinstance(found, T.ArrayType):
        return T.ArrayType(_widened(known.elementType, found.elementType, f"{name}[]"))
    fits = (known == found or isinstance(known, T.StringType) or (isinstance(known, T.DoubleType) and isinstance(found, T.NumericType))
            or (isinstance(known, T.LongType) and isinstance(found, T.IntegralType)))
    if not fits:
        raise SchemaChangeRefused(f"column {name[1:]} has type {known.simpleString()}, but a new file has {found.simpleString()} there")
    return known


class EvolvingIngest:
    """Load landed files of any format into a bronze table that gains the columns that later files bring.

    The schema is inferred from the files of each micro-batch and added to what is remembered from earlier ones, so a
    new column is kept from the first file that has it; earlier rows read NULL there.  A known column keeps its type, and a file whose
    values don't fit it stops the run before anything of its micro-batch is stored.

    Progress lies in the checkpoint.  Each micro-batch writes a folder named by its id, which a replay writes again.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, table_path: str, checkpoint: str, fmt: str = "json",
                 options: dict | None = None, max_files_per_trigger: int = 1000):
        self.spark = spark
        self.landing_dir = landing_dir
        self.table_path = table_path
        self.checkpoint = checkpoint
        self.fmt = fmt
        self.options = ({"mergeSchema": True} if fmt == "parquet" else {}) | (options or {})
        self.max_files_per_trigger = max_files_per_trigger

    def schema(self, before: int | None = None) -> StructType:
        """The remembered schema; with ``before``, as it was before that micro-batch."""
        folder = f"{self.checkpoint}/schemas"
        known = [n for n in committed_batches(self.spark, folder, "batch=") if before is None or n < before]
        return StructType.fromJson(json.loads(self.spark.read.text(f"{folder}/batch={known[-1]:08d}").first()[0])) if known else StructType()

    def run(self) -> None:
        """Take in every file that landed since the last run."""
        def load(batch: DataFrame, batch_id: int) -> None:
            # The names of one micro-batch's files; their content is not read here.
            files = [r[0] for r in batch.select("path").collect()]
            if not files:
                return
            known, found = self.schema(batch_id), self.spark.read.format(self.fmt).options(**self.options).load(files).schema
            schema = _widened(known, found, "")
            typed = StructType([schema[name] for name in found.names])
            rows = self.spark.read.format(self.fmt).options(**self.options).schema(typed).load(files)
            (rows.select("*", F.current_timestamp().alias("processing_time"), F.col("_metadata.file_name").alias("source_file"))
             .write.mode("overwrite").parquet(f"{self.table_path}/batch={batch_id:08d}"))
            if schema != known:
                (self.spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1)
                 .write.mode("overwrite").text(f"{self.checkpoint}/schemas/batch={batch_id:08d}"))

        files = (self.spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
                 .option("maxFilesPerTrigger", self.max_files_per_trigger).load(self.landing_dir))
        (files.writeStream.option("checkpointLocation", f"{self.checkpoint}/stream").foreachBatch(load)
         .trigger(availableNow=True).start().awaitTermination())

    def table(self) -> DataFrame:
        """All rows so far, with the columns of every file."""
        lineage = StructType([T.StructField("processing_time", T.TimestampType()), T.StructField("source_file", T.StringType())])
        return self.spark.read.schema(StructType(self.schema().fields + lineage.fields)).parquet(self.table_path).drop("batch")


def append_table_stream(spark: SparkSession, source: DataFrame, table_path: str, checkpoint: str) -> int:
    """Append a streaming DataFrame's available rows, stamped with ``processing_time``."""
    return run_to_table(source.withColumn("processing_time", F.current_timestamp()), table_path, checkpoint)
