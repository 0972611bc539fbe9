"""Streams over landing folders: batches, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

import pytest

from tests.conftest import same_rows
from wikilens.plans import authors, members
from wikilens.streaming import jobs

SCHEMA = "page_id BIGINT, page_title STRING, category STRING, rev_id BIGINT, author STRING, rev_timestamp TIMESTAMP"


def ts(day, hour=12):
    return dt.datetime(2020, 1, day, hour, tzinfo=dt.timezone.utc)


# Made-up last-editor rows in three arrival files: repeats, a stale row that
# arrives after the current one, a late row for an old day, NULL author and
# category, and authors that differ only by case or a trailing space.
FILES = [
    [(1, "P1", "Arte", 10, "anna", ts(1)), (1, "P1", "Arte", 10, "anna", ts(1)), (2, "P2", "Arte", 20, "Anna", ts(2)),
     (3, "P3", None, 30, "bo", ts(2)), (4, "P4", "Storia", 40, None, ts(3))],
    [(1, "P1", "Arte", 11, "bo", ts(4)), (5, "P5", "Storia", 50, "anna ", ts(4)), (2, "P2", "Storia", 21, "anna", ts(4, 23))],
    [(1, "P1", "Arte", 9, "old", ts(1, 1)), (6, "P6", "Arte", 60, "anna", ts(1, 2)), (7, "P7", "Musica", 70, "anna", ts(5)),
     (7, "P7", "Musica", 70, "anna", ts(5)), (8, "P8", "Sport", 80, "anna", ts(5)), (9, "P9", "Teatro", 90, "anna", ts(5)),
     (10, "P10", "Cinema", 100, "anna", ts(5))],
]


def land(spark, folder, index):
    spark.createDataFrame(FILES[index], SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def all_rows(spark, upto):
    rows = [r for f in FILES[:upto] for r in f]
    return spark.createDataFrame(rows, SCHEMA)


def run(spark, start, landing, table, checkpoint, **kw):
    q = start(spark, landing, spark.createDataFrame([], SCHEMA).schema, table, checkpoint, files_per_batch=1, **kw)
    q.awaitTermination()
    return q


CASES = [
    (jobs.start_author_category_counts, jobs.read_author_category_counts, authors.author_category_counts),
    (jobs.start_daily_category_edits, jobs.read_daily_category_edits, authors.daily_category_edits),
    (jobs.start_last_author_upsert, jobs.read_last_author, authors.current_last_author),
    (jobs.start_top_categories_per_author, jobs.read_top_categories_per_author, authors.top_categories_per_author),
    (partial(jobs.start_author_sessions, gap_days=2), jobs.read_author_sessions, partial(authors.author_activity_sessions, gap_days=2)),
]


@pytest.mark.parametrize("compact_every", [0, 1, 2], ids=["no-snapshots", "snapshot-each", "snapshot-every-2"])
@pytest.mark.parametrize("start, read, batch", CASES, ids=["counts", "daily", "upsert", "top-k", "sessions"])
def test_stream_restart_equals_batch(spark, tmp_dir, start, read, batch, compact_every):
    landing, table, ckpt = (os.path.join(tmp_dir, n) for n in ("landing", "table", "checkpoint"))
    land(spark, landing, 0)
    run(spark, start, landing, table, ckpt, compact_every=compact_every)
    assert same_rows(read(spark, table).collect(), batch(all_rows(spark, 1)).collect())
    # Stop, let two more files arrive, restart from the same checkpoint.
    land(spark, landing, 1)
    land(spark, landing, 2)
    run(spark, start, landing, table, ckpt, compact_every=compact_every)
    expected = batch(all_rows(spark, 3)).collect()
    assert same_rows(read(spark, table).collect(), expected)
    # A restart with nothing new changes nothing.
    run(spark, start, landing, table, ckpt, compact_every=compact_every)
    assert same_rows(read(spark, table).collect(), expected)
    if compact_every:
        assert any("_snapshots" in folders for _, folders, _ in os.walk(table))


def test_top_k_stream_publishes_after_each_batch(spark, tmp_dir):
    landing, table, ckpt = (os.path.join(tmp_dir, n) for n in ("landing", "table", "checkpoint"))
    for i in range(3):
        land(spark, landing, i)
    run(spark, jobs.start_top_categories_per_author, landing, table, ckpt)
    ranking = spark.read.parquet(os.path.join(table, jobs.RANKING))
    assert ranking.select("batch_id").distinct().count() == 3
    anna = sorted(
        (r.category, r.num_edits)
        for r in jobs.read_top_categories_per_author(spark, table).where("author = 'anna'").collect()
    )
    # Arte 3, Musica 2, then Cinema, Sport, Storia and Teatro tie at 1: Teatro is cut.
    assert anna == [("Arte", 3), ("Cinema", 1), ("Musica", 2), ("Sport", 1), ("Storia", 1)]


def test_replay_after_compaction_starts_from_earlier_state(spark, tmp_dir):
    from wikilens.sinks.upsert import compact, read_log, write_batch

    table = os.path.join(tmp_dir, "table")
    ddl = "author string, category string, num_edits long"
    write_batch(spark.createDataFrame([("a", "x", 1)], ddl), table, 0)
    write_batch(spark.createDataFrame([("a", "x", 2)], ddl), table, 1)
    compact(jobs.read_author_category_counts(spark, table), table, 1)
    # Batch 1 replayed: its starting state is batch 0 only, not the snapshot taken at 1.
    before = {tuple(r) for r in read_log(spark, table, before=1).drop("batch_id").collect()}
    assert before == {("a", "x", 1)}
    assert [tuple(r) for r in jobs.read_author_category_counts(spark, table).collect()] == [("a", "x", 2)]


def test_replayed_batch_is_not_counted_twice(spark, tmp_dir):
    from wikilens.sinks.upsert import write_batch

    table = os.path.join(tmp_dir, "table")
    rows = spark.createDataFrame([("a", "x", 3)], "author string, category string, num_edits long")
    write_batch(rows, table, 0)
    write_batch(rows, table, 0)
    assert [tuple(r) for r in jobs.read_author_category_counts(spark, table).collect()] == [("a", "x", 3)]


def test_member_counts_stream(spark, tmp_dir):
    landing, table, ckpt = (os.path.join(tmp_dir, n) for n in ("landing", "table", "checkpoint"))
    ddl = "page_id BIGINT, page_title STRING, category STRING"
    rows = [(1, "a", "X"), (1, "a", "X"), (2, None, "X"), (3, "c", None), (4, "d", "Y")]
    spark.createDataFrame(rows[:2], ddl).write.mode("append").parquet(landing)
    spark.createDataFrame(rows[2:], ddl).write.mode("append").parquet(landing)
    schema = spark.createDataFrame([], ddl).schema
    jobs.start_category_member_counts(spark, landing, schema, table, ckpt, files_per_batch=1).awaitTermination()
    expected = members.category_member_counts(spark.createDataFrame(rows, ddl)).collect()
    assert same_rows(jobs.read_category_member_counts(spark, table).collect(), expected)


def test_daily_stream_with_watermark_matches_batch_without_late_rows(spark, tmp_dir):
    landing, table, ckpt = (os.path.join(tmp_dir, n) for n in ("landing", "table", "checkpoint"))
    # Made-up rows in time order across two files, none later than the watermark.
    first = [(1, "P1", "Arte", 1, "anna", ts(1)), (2, "P2", "Arte", 2, "bo", ts(1, 13))]
    second = [(3, "P3", "Arte", 3, "anna", ts(2)), (4, "P4", "Storia", 4, None, ts(3))]
    for rows in (first, second):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    run(spark, jobs.start_daily_category_edits, landing, table, ckpt, watermark="30 days")
    expected = authors.daily_category_edits(spark.createDataFrame(first + second, SCHEMA)).collect()
    assert same_rows(jobs.read_daily_category_edits(spark, table).collect(), expected)


@pytest.mark.parametrize(
    "read",
    [jobs.read_author_category_counts, jobs.read_category_member_counts, jobs.read_daily_category_edits,
     jobs.read_last_author, jobs.read_top_categories_per_author],
)
def test_reading_before_the_first_batch_gives_an_empty_table(spark, tmp_dir, read):
    df = read(spark, os.path.join(tmp_dir, "not-yet-written"))
    assert df.count() == 0 and df.columns
