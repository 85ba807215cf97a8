"""Quality rules for web text, with line frequencies counted across documents.

Menus, notices and other boilerplate repeat over many documents of one host.  Such
lines are found by counting distinct documents, and a document that loses most of
its words with them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from strata.workspace import read_table

_SPACE = r"[\x20\x09-\x0D]"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE + "+"), lambda w: w != "")


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words of ``_words`` in windows of three words found twice or more, the first time included.

    Windows are sorted by their hash, so equal ones are neighbours; then the starts of repeated ones are
    sorted, and each covers the words up to the next start, three at most.  The arrays are
    columns of their own, since a lambda would build them anew for every element.
    """
    n, following = F.size("_words"), lambda name: F.slice(name, 2, F.greatest(F.size(name), F.lit(1)))
    df = df.withColumn("_windows", F.when(n > 3, F.sort_array(F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.struct(
        F.xxhash64(F.get("_words", i - 1), F.get("_words", i), F.get("_words", i + 1)).alias("hash"), i.alias("at"))))))
    equal = F.zip_with("_windows", following("_windows"), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    df = df.withColumn("_starts", F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull())))))
    covered = F.zip_with("_starts", following("_starts"),
                         lambda at, after: F.least(F.coalesce(after - at, F.lit(3)), F.lit(3)).cast("long"))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_windows", "_starts")


def text_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of the whole text.

    Words are split at white space.  Null and empty texts measure 0 throughout.
    """
    text = F.coalesce(text_column, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _with_repeated_words(docs.withColumn("_words", _words(text))).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    }).drop("_words")


def boilerplate_words(docs: DataFrame, *, id_column: str, text_column: str, host_column: str, max_documents: int,
                      max_share: float) -> DataFrame:
    """``id``, ``text_hash``, ``boilerplate_lines`` and ``lost_words``: numbers, from 0, of the lines of each document that too
    many documents of its host have, and the words in them.

    Lines are compared by their words in lower case with every digit as 0.  Documents
    without such a line are left out.
    """
    text = F.col(text_column)
    rows = docs.where(text.isNotNull()).select(
        F.col(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.col(host_column).alias("host"), text.alias("text"))
    normal = F.regexp_replace(F.lower("line"), "[0-9]", "0")
    lines = rows.select("id", "text_hash", "host", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).select(
        "id", "text_hash", "line_no", F.xxhash64("host", F.array_join(_words(normal), " ")).alias("line"),
        F.size(_words(F.col("line"))).alias("words"), F.xxhash64("host").alias("host")).where("words > 0")
    counted = lines.groupBy("id", "text_hash", "host", "line").agg(F.collect_set(F.struct("line_no", "words")).alias("places"))
    limits = rows.select("id", "text_hash", F.xxhash64("host").alias("host")).distinct().groupBy("host").agg(
        F.greatest(F.lit(max_documents), F.count("*") * max_share).alias("most"))
    frequent = counted.groupBy("host", "line").agg(F.count("*").alias("n")).join(limits, "host").where("n > most").select("line")
    found = counted.join(frequent, "line").groupBy("id", "text_hash").agg(F.sort_array(F.flatten(F.collect_list("places"))).alias("places"))
    return found.select("id", "text_hash", F.col("places.line_no").alias("boilerplate_lines"),
                        F.aggregate("places", F.lit(0).cast("long"), lambda total, place: total + place["words"]).alias("lost_words"))


def quality_verdicts(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
                     min_words: int = 50, max_repeat_percent: int = 50, max_documents: int = 3, max_share: float = 0.05,
                     max_lost_percent: int = 60) -> DataFrame:
    """Measures of each document, ``base_failed``, ``boilerplate_lines``, ``lost_words`` and ``kept``, beside its id.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` of
    them in repeated windows.  A line is boilerplate if more than ``max_documents`` documents of its
    host have it, and more than ``max_share`` of them.  ``boilerplate_lines`` has the numbers of
    such lines, which ``strata.llm.lines.without_lines`` takes out, and ``lost_words`` counts the words in them.  It is kept if it passes the base rules, loses at most ``max_lost_percent`` of
    its words, and at least ``min_words`` remain.

    Null and empty texts fail.  Documents without a host count as one host.  Rows that repeat an id and text count as
    one document, and each gets its verdict.
    """
    measured = text_measures(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), "text").select(
        "id", F.xxhash64("text").alias("text_hash"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    lost = boilerplate_words(docs, id_column=id_column, text_column=text_column, host_column=host_column,
                             max_documents=max_documents, max_share=max_share)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    remain = F.col("n_words") - F.col("lost_words")
    return measured.join(lost.withColumnRenamed("id", "lost_id").withColumnRenamed("text_hash", "lost_hash"),
                         F.col("id").eqNullSafe(F.col("lost_id")) & (F.col("text_hash") == F.col("lost_hash")), "left").withColumns(
        {"boilerplate_lines": F.coalesce("boilerplate_lines", F.array().cast("array<int>")),
         "lost_words": F.coalesce("lost_words", F.lit(0).cast("long")), "base_failed": failed}).withColumn(
        "kept", ~F.col("base_failed") & (remain >= min_words) & (100 * F.col("lost_words") <= max_lost_percent * F.col("n_words"))).drop(
        "text_hash", "lost_id", "lost_hash").withColumnRenamed("id", id_column)


def run_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, by their own measures and by what they share with their host."""
    verdicts = quality_verdicts(read_table(spark, folder, "documents"))
    extra = ["boilerplate_lines", "lost_words"]
    return verdicts.select(*[c for c in verdicts.columns if c not in extra], *extra)
