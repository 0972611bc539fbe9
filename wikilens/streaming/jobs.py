"""The streaming jobs: start a query over a landing folder, read its current table."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wikilens.functions.time import utc_date
from wikilens.operators.ranking import top_k_per_group
from wikilens.plans.authors import DEFAULT_K, SESSION_GAP_DAYS, current_last_author, sessions_of_days
from wikilens.sinks.upsert import BATCH_COL, compact, latest_per_key, read_log, read_log_or_none, write_batch

COUNTS = "counts"
RANKING = "ranking"
DAYS = "days"
SESSIONS = "sessions"
# Every this many batches a stream stores its resolved table as a snapshot, so
# reading the current table never scans more than this many batches past it.
COMPACT_EVERY = 100


def _source(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _run(
    updates: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str,
    available_now: bool,
) -> StreamingQuery:
    writer = (
        updates.writeStream.queryName(name)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _log_writer(
    table: str, resolve: Callable[[DataFrame], DataFrame], compact_every: int = COMPACT_EVERY
) -> Callable[[DataFrame, int], None]:
    """Write each batch into the log; every ``compact_every`` batches, snapshot the resolved table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)
        _maybe_compact(batch.sparkSession, table, resolve, batch_id, compact_every)

    return sink


def _maybe_compact(
    spark: SparkSession, table: str, resolve: Callable[[DataFrame], DataFrame], batch_id: int, every: int
) -> None:
    if every and batch_id > 0 and batch_id % every == 0:
        compact(resolve(read_log(spark, table, before=batch_id + 1)), table, batch_id)


def _counts_resolver(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda log: latest_per_key(log, keys, values)


# Running counts per (author, category).


def start_author_category_counts(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Running last-edit rows per exact (author, category), NULL a value of its own."""
    counts = (
        _source(spark, landing, schema, files_per_batch)
        .groupBy("author", "category")
        .agg(F.count(F.lit(1)).alias("num_edits"))
    )
    sink = _log_writer(table, _counts_resolver(["author", "category"], ["num_edits"]), compact_every)
    return _run(counts, sink, checkpoint, "author_category_counts", available_now)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_author_category_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts; empty until the first batch is written."""
    log = read_log_or_none(spark, table)
    if log is None:
        return _empty(spark, "author string, category string, num_edits bigint")
    return latest_per_key(log, ["author", "category"], ["num_edits"])


# Running membership rows per category.


def start_category_member_counts(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Running membership rows per non-NULL category."""
    counts = (
        _source(spark, landing, schema, files_per_batch)
        .where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("num_rows"))
    )
    sink = _log_writer(table, _counts_resolver(["category"], ["num_rows"]), compact_every)
    return _run(counts, sink, checkpoint, "category_member_counts", available_now)


def read_category_member_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts; empty until the first batch is written."""
    log = read_log_or_none(spark, table)
    if log is None:
        return _empty(spark, "category string, num_rows bigint")
    return latest_per_key(log, ["category"], ["num_rows"])


# Daily edits per category, late rows included.


def start_daily_category_edits(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    watermark: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Running rows per (category, UTC day, author); days stay open for late rows.

    Distinct counts are not incremental, so the state is kept per author
    within the day and the daily table counts authors when it is read. Without
    ``watermark`` every late row counts in its own day however late it is,
    and state grows with the distinct (category, day, author) triples; with a
    watermark such as ``"30 days"`` older days are closed and their state freed.
    """
    stream = _source(spark, landing, schema, files_per_batch).where(F.col("category").isNotNull())
    keys = ["category", utc_date(F.col("rev_timestamp")).alias("day"), "author"]
    if watermark:
        stream = stream.withWatermark("rev_timestamp", watermark)
        keys.append(F.window("rev_timestamp", "1 day").alias("w"))
    triples = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("num_edits"))
    if watermark:
        triples = triples.drop("w")
    sink = _log_writer(table, _counts_resolver(["category", "day", "author"], ["num_edits"]), compact_every)
    return _run(triples, sink, checkpoint, "daily_category_edits", available_now)


def read_daily_category_edits(spark: SparkSession, table: str) -> DataFrame:
    """Current daily counts; empty until the first batch is written."""
    log = read_log_or_none(spark, table)
    if log is None:
        return _empty(spark, "category string, day date, num_edits bigint, num_authors bigint")
    triples = latest_per_key(log, ["category", "day", "author"], ["num_edits"])
    return triples.groupBy("category", "day").agg(
        F.sum("num_edits").alias("num_edits"), F.count("author").alias("num_authors")
    )


# Current last editor per (page_id, category).


def start_last_author_upsert(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert streamed rows into the current last-author table, latest revision wins.

    The stream keeps no state: each batch is cut to its best row per key, and
    reading the table picks the best over all batches. Stale and late rows never
    replace a newer one because the choice is a max over (rev_id, rev_timestamp,
    author).
    """
    log_batch = _log_writer(table, lambda log: current_last_author(log.drop(BATCH_COL)), compact_every)
    return _run(
        _source(spark, landing, schema, files_per_batch),
        lambda batch, batch_id: log_batch(current_last_author(batch), batch_id),
        checkpoint,
        "last_author_upsert",
        available_now,
    )


def read_last_author(spark: SparkSession, table: str) -> DataFrame:
    """The current last-author table; empty until the first batch is written."""
    log = read_log_or_none(spark, table)
    if log is None:
        return _empty(
            spark, "page_id bigint, category string, rev_id bigint, author string, rev_timestamp timestamp"
        )
    return current_last_author(log.drop(BATCH_COL))


# Per-author top-k ranking kept current.


def start_top_categories_per_author(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    k: int = DEFAULT_K,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep each author's top-k categories current and publish them after every batch.

    Counts only grow on an append-only stream, so a pair outside an author's
    previous top k that did not change cannot enter it. Each batch therefore
    re-ranks only the authors it touched, from their previous top k plus their
    updated pairs; the work per batch is proportional to the batch.
    """
    counts_table = posixpath.join(table, COUNTS)
    ranking_table = posixpath.join(table, RANKING)
    counts = (
        _source(spark, landing, schema, files_per_batch)
        .where(F.col("author").isNotNull() & F.col("category").isNotNull())
        .groupBy("author", "category")
        .agg(F.count(F.lit(1)).alias("num_edits"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, counts_table, batch_id)
        updated = session.read.parquet(counts_table).where(F.col(BATCH_COL) == batch_id).drop(BATCH_COL)
        previous = read_log_or_none(session, ranking_table, before=batch_id)
        candidates = updated
        if previous is not None:
            # Only the authors this batch touched are re-ranked, so only their
            # previous rankings are resolved.
            touched = updated.select("author").distinct()
            earlier = _latest_ranking(previous.join(touched, "author", "left_semi"))
            kept = earlier.join(updated.select("author", "category"), ["author", "category"], "left_anti")
            candidates = updated.unionByName(kept.select("author", "category", "num_edits"))
        ranked = top_k_per_group(candidates, ["author"], [F.col("num_edits").desc(), F.col("category")], k)
        write_batch(ranked, ranking_table, batch_id)
        count_rule = _counts_resolver(["author", "category"], ["num_edits"])
        _maybe_compact(session, counts_table, count_rule, batch_id, compact_every)
        _maybe_compact(session, ranking_table, _latest_ranking, batch_id, compact_every)

    return _run(counts, sink, checkpoint, "top_categories_per_author", available_now)


def _latest_ranking(log: DataFrame) -> DataFrame:
    """Each author's rows from the last batch that wrote rows of that author."""
    last = log.groupBy("author").agg(F.max(BATCH_COL).alias("__last"))
    return log.join(last, "author").where(F.col(BATCH_COL) == F.col("__last")).drop("__last")


def read_top_categories_per_author(spark: SparkSession, table: str) -> DataFrame:
    """The current ranking; empty until the first batch is written."""
    log = read_log_or_none(spark, posixpath.join(table, RANKING))
    if log is None:
        return _empty(spark, "author string, category string, num_edits bigint")
    return _latest_ranking(log).select("author", "category", "num_edits")


# Editing sessions per author.


def start_author_sessions(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table: str,
    checkpoint: str,
    gap_days: int = SESSION_GAP_DAYS,
    files_per_batch: int | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep each author's sessions (active days at most ``gap_days`` apart) current after every batch.

    The stream counts rows per author and UTC day, however late they arrive.
    Each batch then publishes all sessions of the authors it touched, from
    their active days so far, and these replace the ones published before. So
    a late row may lengthen a session or join two.
    """
    days_table, sessions_table = posixpath.join(table, DAYS), posixpath.join(table, SESSIONS)
    days = (
        _source(spark, landing, schema, files_per_batch)
        .where("author IS NOT NULL AND rev_timestamp IS NOT NULL")
        .groupBy("author", utc_date(F.col("rev_timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def current(log: DataFrame) -> DataFrame:
        return latest_per_key(log, ["author", "day"], ["n"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, days_table, batch_id)
        log = read_log_or_none(session, days_table, before=batch_id + 1)
        if log is None:  # no batch had a usable row yet
            return
        touched = log.where(F.col(BATCH_COL) == batch_id).select("author").distinct()
        write_batch(sessions_of_days(current(log.join(touched, "author", "left_semi")), gap_days), sessions_table, batch_id)
        _maybe_compact(session, days_table, current, batch_id, compact_every)
        _maybe_compact(session, sessions_table, _latest_ranking, batch_id, compact_every)

    return _run(days, sink, checkpoint, "author_sessions", available_now)


def read_author_sessions(spark: SparkSession, table: str) -> DataFrame:
    """The current sessions; empty until the first batch is written."""
    log = read_log_or_none(spark, posixpath.join(table, SESSIONS))
    if log is None:
        return _empty(spark, "author string, first_day date, last_day date, num_days bigint, num_edits bigint")
    return _latest_ranking(log).select(
        "author", F.col("session_start").alias("first_day"), F.col("session_end").alias("last_day"), "num_days",
        F.col("num_rows").alias("num_edits"),
    )
