"""Incremental tables and streams: repeated deliveries, late repeats and
restarts never double count."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadstats.operators.incremental import AppendOnlyTable, UpsertTable, _with_row_hash, latest_per_key
from roadstats.plans import jobs
from roadstats.sources.tables import SCHEMAS, read_table
from roadstats.streaming import streams as S


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _odd(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_append_only_table_skips_held_rows_and_repeated_batches(spark, scratch):
    schema = "k int, v string"
    b0 = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], schema)
    b1 = spark.createDataFrame([(2, None), (3, "c"), (1, "A")], schema)
    b2 = spark.createDataFrame([(3, "c"), (None, None), (None, None)], schema)
    path = os.path.join(scratch, "t")
    table = AppendOnlyTable(spark, path)
    assert table.apply(b0, "b0") == 2
    assert table.apply(b1, "b1") == 2
    assert table.apply(b1, "b1") == 0
    # A new handle on the same folder resumes from the ledger.
    again = AppendOnlyTable(spark, path)
    assert again.applied() == ["b0", "b1"]
    assert again.apply(b0, "b0") == 0
    assert again.apply(b2, "b2") == 1
    assert _rows(again.table()) == Counter([(1, "a"), (2, None), (3, "c"), (1, "A"), (None, None)])
    # Re-applying the same rows under a new batch id adds nothing either.
    assert again.apply(b0.union(b1), "b3") == 0


def test_append_only_table_redoes_a_batch_cut_short(spark, scratch):
    schema = "k int, v string"
    b0 = spark.createDataFrame([(1, "a")], schema)
    b1 = spark.createDataFrame([(2, "b"), (1, "a")], schema)
    path = os.path.join(scratch, "t")
    table = AppendOnlyTable(spark, path)
    table.apply(b0, "b0")
    # A stop after writing batch b1's rows but before its ledger entry:
    # the folder exists, the ledger does not name it.
    b1.write.mode("overwrite").parquet(table._folder(1))
    assert table.applied() == ["b0"]
    assert table.apply(b1, "b1") == 1
    assert _rows(table.table()) == Counter([(1, "a"), (2, "b")])


def test_latest_per_key_takes_greatest_row_with_null_lowest(spark):
    rows = [(1, 1, None, "x"), (1, 1, "A", None), (1, 1, "A", "b"), (1, 2, "z", "q"),
            (2, 1, None, None), (2, 1, None, "a")]
    df = spark.createDataFrame(rows, "crash_id long, unit_nbr int, c1 string, c2 string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["crash_id", "unit_nbr"]).collect())
    assert got == [(1, 1, "A", "b"), (1, 2, "z", "q"), (2, 1, None, "a")]


def test_upsert_table_later_batches_replace_and_rerun_changes_nothing(spark, scratch):
    schema = "crash_id long, unit_nbr int, colour string"
    b0 = spark.createDataFrame([(1, 1, "RED"), (1, 2, "BLU"), (2, 1, None)], schema)
    b1 = spark.createDataFrame([(1, 1, None), (2, 1, "GRN"), (2, 1, "BLK"), (3, 1, "WHI")], schema)
    table = UpsertTable(spark, os.path.join(scratch, "u"), ["crash_id", "unit_nbr"])
    table.merge(b0, "b0")
    table.merge(b1, "b1")
    table.merge(b0, "b0")
    want = Counter([(1, 1, None), (1, 2, "BLU"), (2, 1, "GRN"), (3, 1, "WHI")])
    assert _rows(table.table()) == want
    resumed = UpsertTable(spark, os.path.join(scratch, "u"), ["crash_id", "unit_nbr"])
    assert resumed.merge(b1, "b1") == 0
    assert _rows(resumed.table()) == want


def test_upsert_table_rewrites_only_the_parts_that_a_batch_touches(spark, scratch):
    schema = "k long, v string"
    table = UpsertTable(spark, os.path.join(scratch, "u"), ["k"], buckets=16)
    assert table.merge(spark.createDataFrame([], schema), "none") == 0
    assert _rows(table.table()) == Counter()
    table.merge(spark.createDataFrame([(i, "old") for i in range(200)], schema), "b0")
    assert table.merge(spark.createDataFrame([(7, "new")], schema), "b1") == 1
    written = [len(glob.glob(os.path.join(scratch, "u", f"version_{v:06d}", "rows", "_bucket=*"))) for v in (1, 2)]
    assert written == [16, 1]
    assert _rows(table.table()) == Counter([(i, "new" if i == 7 else "old") for i in range(200)])


def test_stream_job_goes_on_where_an_earlier_run_stopped(spark, scratch):
    persons = read_table(spark, _odd("persons"), "persons")
    export, sent = os.path.join(scratch, "export"), []
    job = jobs.streaming_person_dedup
    spark.conf.set("roadstats.run.dir", os.path.join(scratch, "run"))
    try:
        for remainder in (0, 1):  # the second delivery repeats the first
            sent.append(persons.where(F.pmod("crash_id", F.lit(2)) <= remainder))
            sent[-1].write.mode("append").parquet(os.path.join(export, "persons.parquet"))
            assert _rows(job(spark, export)) == _rows(sent[-1].distinct())
        batches = os.listdir(os.path.join(scratch, "run", "person_dedup", "checkpoint", "commits"))
        assert {"0", "1"} <= set(batches)
    finally:
        spark.conf.unset("roadstats.run.dir")


def _stage_files(spark, df, folder, parts, prefix):
    """Write ``df`` as ``parts`` Parquet files named ``<prefix>-<k>.parquet``
    in ``folder``; file k holds rows with ``_k = k``."""
    os.makedirs(folder, exist_ok=True)
    for k in range(parts):
        tmp = f"{folder}_staging/{prefix}-{k}"
        df.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(tmp)
        part = glob.glob(os.path.join(tmp, "*.parquet"))[0]
        shutil.move(part, os.path.join(folder, f"{prefix}-{k}.parquet"))


def _persons_with_late_repeats(spark):
    raw = read_table(spark, _odd("persons"), "persons")
    # Each row goes to file (prsn_nbr + crash_id) mod 4; a copy of every
    # fifth row is sent again in the last file, arriving late.
    keyed = raw.withColumn("_k", F.pmod(F.col("crash_id") + F.col("prsn_nbr"), F.lit(4)))
    late = raw.where(F.pmod(F.col("crash_id"), F.lit(5)) == 0).withColumn("_k", F.lit(3))
    return raw, keyed.unionByName(late)


def test_streaming_dedup_counts_and_restart(spark, scratch):
    raw, staged = _persons_with_late_repeats(spark)
    src = os.path.join(scratch, "src")
    _stage_files(spark, staged.where(F.col("_k") < 2), src, 2, "persons-a")
    rows_dir, ck = os.path.join(scratch, "rows"), os.path.join(scratch, "ck")
    counts_dir, ck2 = os.path.join(scratch, "counts"), os.path.join(scratch, "ck2")

    def run():
        stream = S.table_stream(spark, src, "persons", "persons-*.parquet", max_files_per_trigger=1)
        S.run_to_end(S.start_distinct_rows(stream, rows_dir, ck),
                     S.start_running_counts(S.state_counts(
                         S.table_stream(spark, src, "persons", "persons-*.parquet", 1)),
                         counts_dir, ck2))

    run()
    first = spark.read.schema(SCHEMAS["persons"]).parquet(rows_dir).count()
    assert first == staged.where(F.col("_k") < 2).drop("_k").distinct().count()
    # More files arrive, the stream restarts on the same checkpoints.
    _stage_files(spark, staged.where(F.col("_k") >= 2).withColumn("_k", F.col("_k") - 2),
                 src, 2, "persons-b")
    run()
    out = spark.read.schema(SCHEMAS["persons"]).parquet(rows_dir)
    assert _rows(out) == _rows(raw.distinct())
    batch_counts = Counter({r.drvr_lic_state_id: r.n for r in
                            raw.distinct().groupBy("drvr_lic_state_id").agg(F.count(F.lit(1)).alias("n")).collect()})
    stream_counts = Counter({r.drvr_lic_state_id: r.n for r in spark.read.parquet(counts_dir).collect()})
    assert stream_counts == batch_counts


def test_streaming_day_counts_with_late_units(spark, scratch):
    units = read_table(spark, _odd("units"), "units")
    staged = units.withColumn("_k", F.pmod(F.col("crash_id"), F.lit(3)))
    src = os.path.join(scratch, "src")
    _stage_files(spark, staged, src, 3, "units-x")
    stream = S.table_stream(spark, src, "units", "units-*.parquet", max_files_per_trigger=1)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    S.run_to_end(*S.crashes_per_day(spark, stream, out, ck))
    got = {r.day: (r.crashes, r.units) for r in S.read_day_counts(spark, out).collect()}
    day = F.to_date(F.col("crash_ts"))
    want = {r.day: (r.crashes, r.units) for r in units.where(F.col("crash_ts").isNotNull())
            .groupBy(day.alias("day")).agg(F.count_distinct("crash_id").alias("crashes"),
                                           F.count_distinct("crash_id", "unit_nbr").alias("units"))
            .collect()}
    assert got == want


def test_streaming_charge_alerts_once_each(spark, scratch):
    charges = read_table(spark, _odd("charges"), "charges")
    staged = charges.unionByName(charges).withColumn("_k", F.pmod(F.col("unit_nbr"), F.lit(2)))
    src = os.path.join(scratch, "src")
    _stage_files(spark, staged, src, 2, "charges-x")
    out, ck = os.path.join(scratch, "alerts"), os.path.join(scratch, "ck")
    S.run_to_end(S.start_charge_alerts(
        S.table_stream(spark, src, "charges", "charges-*.parquet", 1), out, ck))
    got = spark.read.parquet(out)
    assert got.count() == got.distinct().count()
    kinds = Counter(r.kind for r in got.collect())
    assert set(kinds) <= {"alcohol", "speed", "both"}
    lowered = F.lower(F.col("charge"))
    want = charges.where(lowered.contains("alcohol") | lowered.contains("speed")).distinct().count()
    assert got.count() == want


def test_streaming_day_counts_survive_a_restart(spark, scratch):
    units = read_table(spark, _odd("units"), "units")
    staged = units.withColumn("_k", F.pmod(F.col("crash_id"), F.lit(4)))
    src = os.path.join(scratch, "src")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def run():
        stream = S.table_stream(spark, src, "units", "units-*.parquet", max_files_per_trigger=1)
        S.run_to_end(*S.crashes_per_day(spark, stream, out, ck))

    _stage_files(spark, staged.where(F.col("_k") < 2), src, 2, "units-a")
    run()
    # The rest arrives, with every row of the first half sent again late.
    late = staged.where(F.col("_k") >= 2).withColumn("_k", F.col("_k") - 2).unionByName(
        staged.where(F.col("_k") < 2).withColumn("_k", F.lit(1)))
    _stage_files(spark, late, src, 2, "units-b")
    run()
    got = {r.day: (r.crashes, r.units) for r in S.read_day_counts(spark, out).collect()}
    day = F.to_date(F.col("crash_ts"))
    want = {r.day: (r.crashes, r.units) for r in units.where(F.col("crash_ts").isNotNull())
            .groupBy(day.alias("day")).agg(F.count_distinct("crash_id").alias("crashes"),
                                           F.count_distinct("crash_id", "unit_nbr").alias("units"))
            .collect()}
    assert got == want


def test_append_only_table_compares_full_rows_when_hashes_collide(spark, scratch, monkeypatch):
    import roadstats.operators.incremental as inc
    # Every row gets the same hash, so each new row must be told apart from
    # stored rows by a full comparison.
    monkeypatch.setattr(inc, "_with_row_hash",
                        lambda df: df.withColumn(inc._ROW_HASH, F.lit(0).cast("long")))
    schema = "k int, v string"
    table = AppendOnlyTable(spark, os.path.join(scratch, "t"))
    assert table.apply(spark.createDataFrame([(1, "a"), (2, None)], schema), "b0") == 2
    assert table.apply(spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (1, "b")], schema), "b1") == 2
    assert _rows(table.table()) == Counter([(1, "a"), (2, None), (3, "c"), (1, "b")])


@pytest.fixture()
def large_tables(spark):
    """Lets tables of a few thousand rows count as too large to be sent to every task."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3000")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_rows_are_not_shuffled_to_find_the_few_held(spark, scratch, large_tables):
    numbers = spark.range(20000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"))
    table = AppendOnlyTable(spark, os.path.join(scratch, "t"))
    assert table.apply(numbers.where("id < 10000"), "b0") == 10000
    _with_row_hash(numbers.where("id >= 9990")).write.parquet(os.path.join(scratch, "rows"))
    fresh = table._not_held(spark.read.parquet(os.path.join(scratch, "rows")), table._stored(table.ledger.entries()))
    assert "SortMergeJoin [_row_hash" not in _plan(fresh)
    assert fresh.count() == 10000
    assert table.apply(numbers.where("id >= 9990"), "b1") == 10000
    assert table.table().count() == 20000


def test_stored_rows_are_not_shuffled_to_replace_a_few(spark, scratch, large_tables, monkeypatch):
    numbers = spark.range(10000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("v"))
    table = UpsertTable(spark, os.path.join(scratch, "u"), ["id"], buckets=4)
    table.merge(numbers, "b0")
    batch = spark.range(9990, 12000).select("id", F.lit("new").alias("v"))
    kept = table._kept(table.table(), batch)
    assert "Exchange hashpartitioning" not in _plan(kept)
    assert kept.count() == 9990
    monkeypatch.setattr("roadstats.operators.incremental._FILES_OF_A_BUCKET", 1)
    for i in range(3):  # small batches leave few files
        table.merge(batch.where(F.col("id") % 3 == i), f"b{i + 1}")
    assert _rows(table.table().groupBy(F.col("v") == "new").count()) == Counter([(False, 9990), (True, 2010)])
    assert len(table.table().inputFiles()) <= 8
