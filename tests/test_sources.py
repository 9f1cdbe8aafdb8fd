"""CSV reading and manifest loading."""

from __future__ import annotations

import json
import os
import time
from collections import Counter

import pytest

from roadstats.session import materialize
from roadstats.sources.tables import SCHEMAS, TABLES, clean, read_table, table_path


def _odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _manifest(folder, entries):
    path = os.path.join(folder, "manifest.yaml")
    with open(path, "w") as fh:
        json.dump({"tables": entries}, fh)
    return path


def _entries(data_dir):
    return [{"name": t, "path": table_path(data_dir, t)} for t in TABLES]


def test_report_runner_rerun_gives_the_same_table(spark, scratch):
    from roadstats.plans.report import report, run_report
    manifest = _manifest(scratch, _entries(_odd()))
    out = os.path.join(scratch, "report")
    first = Counter(tuple(r) for r in run_report(spark, manifest, os.path.join(scratch, "w"), out).collect())
    second = Counter(tuple(r) for r in run_report(spark, manifest, os.path.join(scratch, "w"), out).collect())
    assert first == second
    direct = report(*(clean(read_table(spark, _odd(), t))
                      for t in ("persons", "units", "charges", "endorsements", "damages")))
    assert first == Counter(tuple(r) for r in direct.collect())
    assert {r[0] for r in first} == {
        "male_fatalities", "two_wheeler_charges", "top_state_for_females", "injury_makes_ranked",
        "ethnicity_by_body_style", "alcohol_zip_codes", "severe_insured_crashes", "speeding_makes"}


def test_report_from_csv_exports_equals_report_from_parquet(spark, scratch):
    from roadstats.plans.report import run_report
    entries = []
    for t in TABLES:
        path = os.path.join(scratch, "csv", t)
        (read_table(spark, _odd(), t).write.option("header", "true").option("escape", '"')
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(path))
        entries.append({"name": t, "path": path, "format": "csv",
                        "columns": {f.name: f.dataType.simpleString() for f in SCHEMAS[t].fields}})
    from_csv = run_report(spark, _manifest(scratch, entries), os.path.join(scratch, "w1"),
                          os.path.join(scratch, "r1"))
    parquet_manifest = os.path.join(scratch, "pq")
    os.makedirs(parquet_manifest)
    from_parquet = run_report(spark, _manifest(parquet_manifest, _entries(_odd())),
                              os.path.join(scratch, "w2"), os.path.join(scratch, "r2"))
    assert Counter(tuple(r) for r in from_csv.collect()) == \
        Counter(tuple(r) for r in from_parquet.collect())


def test_tables_keep_extra_columns_and_must_have_the_required_ones(spark, scratch):
    import pytest

    from roadstats.sources.tables import load_clean
    damages = spark.createDataFrame([(1, "FENCE", "x"), (1, "FENCE", "y")], "crash_id long, damaged_property string, note string")
    damages.write.parquet(f"{scratch}/damages.parquet")
    assert load_clean(spark, scratch, "damages").count() == 2
    damages.drop("damaged_property").write.parquet(f"{scratch}/other/damages.parquet")
    with pytest.raises(ValueError, match="damaged_property"):
        load_clean(spark, f"{scratch}/other", "damages")


def test_streams_read_tables_of_several_files(spark, scratch, odd):
    from roadstats.plans import jobs
    from roadstats.sources.tables import load_clean, read_table
    read_table(spark, odd, "persons").repartition(3).write.parquet(f"{scratch}/persons.parquet")
    assert jobs.streaming_person_dedup(spark, scratch).count() == load_clean(spark, odd, "persons").count()


def test_a_written_table_leaves_no_shuffle_files(spark):
    def shuffles() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").split("\n") if "/shuffle_" in f}

    before = shuffles()
    table = materialize(spark.range(1000).repartition(4, "id"), "numbers")
    until = time.monotonic() + 10  # the files go in the background
    while shuffles() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffles() - before
    assert table.count() == 1000
