"""Answers stay exact when one unit key holds about a third of all rows, or
one row is copied until it makes up about a third of its table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roadstats.plans import analyses, jobs, profiles, quality, table_operations
from roadstats.sources.tables import TABLES, read_table
from tests.compare import assert_same

HOT_CRASH, HOT_UNIT = 10000001, 1


@pytest.fixture(scope="module")
def skewed_export(spark, tmp_path_factory):
    """The odd export plus, for one made-up unit key, copies of persons and
    charges rows re-keyed onto it (distinct person numbers), so that key
    carries about a third of each table."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = str(tmp_path_factory.mktemp("skewed"))
    for t in TABLES:
        df = read_table(spark, src, t)
        if t in ("persons", "charges"):
            extra = df.sample(0.5, seed=7)
            extra = extra.withColumn("crash_id", F.lit(HOT_CRASH).cast("long"))
            if "unit_nbr" in df.columns:
                extra = extra.withColumn("unit_nbr", F.lit(HOT_UNIT))
            if t == "persons":
                extra = extra.withColumn("prsn_nbr", F.monotonically_increasing_id().cast("int") + 100)
            df = df.unionByName(extra)
        df.coalesce(1).write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


CASES = [
    ("two_wheeler_charges", analyses.TWO_WHEELER_CHARGES_SQL),
    ("injury_makes_ranked", analyses.INJURY_MAKES_RANKED_SQL),
    ("ethnicity_by_body_style", analyses.ETHNICITY_BY_BODY_STYLE_SQL),
    ("alcohol_zip_codes", analyses.ALCOHOL_ZIP_CODES_SQL),
    ("severe_insured_crashes", analyses.SEVERE_INSURED_CRASHES_SQL),
    ("speeding_makes", analyses.SPEEDING_MAKES_SQL),
    ("join_single_key", table_operations.JOIN_SINGLE_KEY_SQL),
    ("dedup_by_key", table_operations.DEDUP_BY_KEY_SQL),
    ("crash_person_counts", profiles.CRASH_PERSON_COUNTS_SQL),
    ("top_charge_per_body_style", profiles.TOP_CHARGE_PER_BODY_STYLE_SQL),
    ("crash_summary", profiles.CRASH_SUMMARY_SQL),
    ("fatal_crash_factors", profiles.FATAL_CRASH_FACTORS_SQL),
    ("orphan_person_rows", quality.ORPHAN_PERSON_ROWS_SQL),
    ("person_key_conflicts", quality.PERSON_KEY_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_hot_unit_key_changes_no_answer(spark, skewed_export, name, sql):
    persons = read_table(spark, skewed_export, "persons")
    hot = persons.where((F.col("crash_id") == HOT_CRASH) & (F.col("unit_nbr") == HOT_UNIT)).count()
    assert hot * 4 > persons.count()
    assert_same(getattr(jobs, name)(spark, skewed_export), skewed_export, sql)


@pytest.fixture(scope="module")
def copied_export(spark, tmp_path_factory):
    """The odd export where one persons row and one units row are each
    repeated until the copies make up about a third of their table, spread
    over several files so that every scan task sees some of them."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    out = str(tmp_path_factory.mktemp("copied"))
    for t in TABLES:
        df = read_table(spark, src, t)
        if t in ("persons", "units"):
            n = df.count()
            one = df.where(F.col("crash_id").isNotNull()).orderBy(*df.columns).limit(1)
            copies = one.select("*", F.explode(F.array_repeat(F.lit(0), n // 2)).alias("_r"))
            copies = copies.drop("_r")
            df = df.unionByName(copies).repartition(4)
        df.write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


COPY_CASES = [
    ("male_fatalities", analyses.MALE_FATALITIES_SQL),
    ("injury_makes_ranked", analyses.INJURY_MAKES_RANKED_SQL),
    ("ethnicity_by_body_style", analyses.ETHNICITY_BY_BODY_STYLE_SQL),
    ("speeding_makes", analyses.SPEEDING_MAKES_SQL),
    ("count_rows", table_operations.COUNT_ROWS_SQL),
    ("crash_summary", profiles.CRASH_SUMMARY_SQL),
    ("fatal_crash_factors", profiles.FATAL_CRASH_FACTORS_SQL),
]


@pytest.mark.parametrize("name,sql", COPY_CASES, ids=[c[0] for c in COPY_CASES])
def test_a_heavily_copied_row_changes_no_answer(spark, copied_export, name, sql):
    units = read_table(spark, copied_export, "units")
    top = units.groupBy(*units.columns).count().agg(F.max("count")).first()[0]
    assert top * 4 > units.count()
    assert_same(getattr(jobs, name)(spark, copied_export), copied_export, sql)
