"""Comparison of exports, publication of persons, notices from two streams, and CSV
deliveries: what must hold whatever the data."""

from __future__ import annotations

import json
import os
import random
import re
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadstats.plans import jobs
from roadstats.plans.archive import dated, read_archive, write_archive
from roadstats.plans.release import coarse_persons, read_release_report, release_persons
from roadstats.plans.timeliness import expected_crash_counts, late_report_share
from roadstats.session import output_dir
from roadstats.sources.tables import SCHEMAS, load_clean, read_table
from roadstats.streaming import streams


def _split(table: pa.Table, folder, name: str, order: list[int], parts: int) -> None:
    """The rows of ``table`` in the given order, as several files."""
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    for k in range(parts):
        a, b = len(table) * k // parts, len(table) * (k + 1) // parts
        pq.write_table(table.slice(a, b - a), os.path.join(folder, f"{name}-{k}.parquet"))


# Comparison of exports ---------------------------------------------------------


# Publication of persons ------------------------------------------------------------

def test_every_released_group_stands_for_enough_persons(spark, odd, scratch):
    persons = load_clean(spark, odd, "persons")
    released = Counter(tuple(r) for r in release_persons(persons, scratch).collect())
    report = read_release_report(spark, scratch).head()
    assert report.clean_rows == persons.count() and report.released_rows == sum(released.values())
    assert report.withheld_rows == report.clean_rows - report.released_rows > 0
    # Count the persons who could stand behind each released group of attributes.
    behind: dict[tuple, set] = {}
    for r in coarse_persons(persons).collect():
        for area in (r.zip3, None):
            behind.setdefault((r.age_band, r.prsn_gndr_id, r.prsn_ethnicity_id, area), set()).add((r.crash_id, r.unit_nbr, r.prsn_nbr))
    assert all(len(behind[row[:4]]) >= 10 for row in released)


def test_copies_of_one_person_do_not_make_a_group(spark, scratch):
    """Ten versions of one person's record stay withheld, ten persons do not."""
    def row(crash, age_note):
        return (crash, 1, 1, "DRIVER", age_note, "KILLED", 30, "WHITE", "MALE", None, None, None, None, "78701")

    rows = [row(1, str(i)) for i in range(12)]
    one = release_persons(spark.createDataFrame(rows, SCHEMAS["persons"]), f"{scratch}/one")
    assert one.count() == 0
    ten = release_persons(spark.createDataFrame([row(i, "x") for i in range(10)], SCHEMAS["persons"]), f"{scratch}/ten")
    assert {tuple(r) for r in ten.collect()} == {("25-44", "MALE", "WHITE", "787", "KILLED")} and ten.count() == 10


# Notices from two streams --------------------------------------------------------------

@pytest.mark.parametrize("seed", [1, 2])
def test_notices_do_not_depend_on_order_or_restarts(spark, odd, tmp_path, seed):
    made = random.Random(seed)
    source, sink, state = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "state")
    for table in ("persons", "units"):
        rows = pq.read_table(os.path.join(odd, f"{table}.parquet"))
        order = list(range(len(rows)))
        made.shuffle(order)
        _split(rows, str(tmp_path / "all"), table, order + order[:50], 4)
    files = sorted(os.listdir(tmp_path / "all"))
    made.shuffle(files)
    os.makedirs(source)
    for start in range(0, len(files), 3):
        for f in files[start:start + 3]:
            shutil.copy(tmp_path / "all" / f, source)
        tables = [streams.table_stream(spark, source, t, max_files_per_trigger=1) for t in ("persons", "units")]
        streams.run_to_end(streams.start_notices(streams.fatality_notices(*tables), sink, state))
    got = Counter(tuple(r) for r in spark.read.parquet(sink).collect())
    assert got == Counter(tuple(r) for r in jobs.streaming_fatality_notices(spark, odd).collect())
    assert got and set(got.values()) == {1}


def test_streams_tell_rows_apart_by_extra_columns(spark, odd, tmp_path):
    persons = pq.read_table(os.path.join(odd, "persons.parquet"))
    doubled = pa.concat_tables([persons.append_column("officer", pa.array([name] * len(persons))) for name in ("a", "b")])
    pq.write_table(doubled, tmp_path / "persons.parquet")
    streamed, batch = jobs.streaming_fatality_count(spark, str(tmp_path)).head()[0], jobs.male_fatalities(spark, str(tmp_path)).head()[0]
    assert streamed == batch == 2 * jobs.male_fatalities(spark, odd).head()[0]


# Output and CSV deliveries ------------------------------------------------------------------

def test_two_exports_keep_their_own_output(spark, odd, sf0001):
    assert output_dir(spark, "job", "/a/export") == output_dir(spark, "job", "/a/export/") != output_dir(spark, "job", "/b/export")
    first = jobs.crash_summary(spark, odd)
    before = first.count()
    jobs.crash_summary(spark, sf0001)
    assert len(first.collect()) == before


# Archive by month ------------------------------------------------------------------------------

def test_a_month_of_the_archive_is_read_alone(spark, odd, scratch):
    tables = {t: load_clean(spark, odd, t) for t in ("persons", "units")}
    counts = write_archive(tables, scratch)
    month = counts.where("month != 'unknown'").orderBy("month").head().month
    stored = read_archive(spark, scratch, "persons", tables["persons"].schema)
    files = stored.where(F.col("crash_month") == month).select(F.input_file_name()).distinct().collect()
    assert files and all(f"crash_month={month}" in f[0] for f in files)
    assert "PartitionFilters: [isnotnull(crash_month" in stored.where(F.col("crash_month") == month)._jdf.queryExecution().toString()
    before = Counter(tuple(r) for r in tables["persons"].collect())
    write_archive(tables, scratch)  # a rerun replaces the archive
    assert Counter(tuple(r)[:-1] for r in read_archive(spark, scratch, "persons", tables["persons"].schema).collect()) == before


def test_archive_counts_repeats_once_and_moves_rows_by_crash(spark, scratch):
    """Crash 0 holds most rows; crash 1 has no time."""
    units = spark.sql("SELECT if(id < 150, 0, id % 150) AS crash_id, cast(id AS int) AS unit_nbr, "
                      "if(id % 150 = 1 AND id > 150, NULL, timestamp'2024-01-10 00:00:00Z') AS crash_ts FROM range(300)")
    units = units.union(units).union(units.where("unit_nbr = 7"))
    notes = units.selectExpr("crash_id", "cast(unit_nbr AS string) AS damaged_property").union(spark.sql("SELECT 999L, 'fence'"))
    counts = write_archive({"units": units, "damages": notes}, scratch)
    assert {tuple(r) for r in counts.collect()} == {
        ("units", "2024-01", 299, 149), ("units", "unknown", 1, 1), ("damages", "2024-01", 299, 149), ("damages", "unknown", 2, 2)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = dated(notes, spark.range(150).selectExpr("id AS crash_id", "'2024-01' AS crash_month"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Only rows of crashes that hold a large share are dealt by the whole row.
    assert len(re.findall(r"hashpartitioning\(crash_id#\d+L?, damaged_property#\d+,", plan)) == 1, plan


# Timeliness -----------------------------------------------------------------------------------

def test_expected_counts_by_hand(spark):
    """January saw half of its crashes a month late, so February is expected to double."""
    units = spark.sql("SELECT id AS crash_id, 1 AS unit_nbr, if(id < 4, timestamp'2024-01-10 00:00:00Z', timestamp'2024-02-10 00:00:00Z') AS crash_ts FROM range(7)")
    receipts = spark.sql("SELECT id AS crash_id, 1 AS unit_nbr, if(id < 2, timestamp'2024-01-11 00:00:00Z', timestamp'2024-02-11 00:00:00Z') AS received_ts FROM range(6)")
    got = {tuple(r) for r in expected_crash_counts(units, receipts).collect()}
    assert got == {("2024-01", 1, 4, 4.0), ("2024-02", 0, 2, 4.0)}
    assert {tuple(r) for r in late_report_share(units, receipts).collect()} == {("2024-01", 4, 4, 2, 0.5), ("2024-02", 3, 2, 0, 0.0)}
    assert expected_crash_counts(units.limit(0), receipts).collect() == []
