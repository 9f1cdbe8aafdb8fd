"""Properties of the eight analyses: empty inputs, repeated deliveries and
partitioning never change an answer."""

from __future__ import annotations

import os
from collections import Counter

from roadstats.plans.report import report
from roadstats.sources.tables import SCHEMAS, clean, read_table

TABLES = ("persons", "units", "charges", "endorsements", "damages")


def _report_rows(tables):
    return Counter(tuple(r) for r in report(*(tables[t] for t in TABLES)).collect())


def test_empty_tables_give_zero_counts_and_no_ranked_rows(spark):
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in TABLES}
    rows = _report_rows(empty)
    assert rows == Counter([
        ("male_fatalities", 1, None, None, 0),
        ("two_wheeler_charges", 1, None, None, 0),
        ("severe_insured_crashes", 1, None, None, 0),
    ])


def test_repeats_and_partitioning_change_no_answer(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = {t: read_table(spark, data_dir, t) for t in TABLES}
    once = _report_rows({t: clean(df) for t, df in raw.items()})
    # Every row delivered twice more, in another order and partitioning.
    again = {t: clean(df.unionByName(df).unionByName(df.sample(0.5, seed=3))
                      .repartition(13).sortWithinPartitions("crash_id"))
             for t, df in raw.items()}
    assert _report_rows(again) == once
    assert sum(1 for r in once if r[0] == "ethnicity_by_body_style") > 1
