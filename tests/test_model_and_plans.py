"""The fatality risk model on planted and on real rows, and the shape of the
physical plans (pushdown, pruning, no Python and no pair explosion)."""

from __future__ import annotations

import contextlib
import io
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadstats.plans import analyses, jobs, model, risk
from roadstats.sources.tables import SCHEMAS, clean, load_clean, read_table


def _data(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_model_learns_a_planted_signal(spark):
    # Made-up persons and units for the test: motorcyclists with a positive
    # alcohol result are killed far more often than anyone else.
    rng = random.Random(5)
    persons, units = [], []
    for crash in range(1, 4001):
        bike = rng.random() < 0.3
        units.append((crash, 1, "MOTOR VEHICLE", None, None, 2015, None, None, None,
                      "MOTORCYCLE" if bike else "PICKUP", None, "DAMAGED 3", None, None, None))
        drunk = rng.random() < 0.3
        risk = 0.6 if (bike and drunk) else 0.03
        sev = "KILLED" if rng.random() < risk else "NOT INJURED"
        persons.append((crash, 1, 1, "DRIVER", "FRONT LEFT", sev, rng.randint(16, 80), "WHITE",
                        "MALE", "POSITIVE" if drunk else "NEGATIVE", None, "DRIVER LICENSE",
                        "TX", None))
    p = spark.createDataFrame(persons, SCHEMAS["persons"])
    u = spark.createDataFrame(units, SCHEMAS["units"])
    scored = model.fatality_risk(p, u)
    assert scored.count() == len(persons)
    assert model.held_out_auc(scored) > 0.8
    loss, const = model.held_out_log_loss(scored)
    assert loss < const


def test_model_scores_every_clean_person_with_a_calibrated_chance(spark):
    data_dir = _data("sf0.01")
    persons = load_clean(spark, data_dir, "persons")
    scored = jobs.fatality_risk_model(spark, data_dir)
    assert scored.count() == persons.count()
    stats = scored.agg(F.min("p_killed"), F.max("p_killed"), F.avg("p_killed"),
                       F.avg("killed")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert abs(stats[2] - stats[3]) < 0.01
    loss, const = model.held_out_log_loss(scored)
    assert loss <= const + 0.01


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PLAN_JOBS = (
    "male_fatalities", "two_wheeler_charges", "top_state_for_females", "injury_makes_ranked",
    "ethnicity_by_body_style", "alcohol_zip_codes", "severe_insured_crashes", "speeding_makes",
    "join_chain", "join_attach_distinct", "top_charge_per_body_style", "crash_person_counts",
    "dedup_by_key", "top_value_per_group", "semi_join_top_values", "crashes_per_month",
    "charge_text_counts", "units_per_crash_histogram", "crash_summary", "fatal_crash_factors")


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_without_pair_explosion(spark, name):
    df = getattr(jobs, name)(spark, _data("sf0.001"))
    plan = _plan(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_filters_reach_the_scan_and_columns_are_pruned(spark):
    data_dir = _data("sf0.001")
    plan = _plan(jobs.filter_equals(spark, data_dir))
    assert "PushedFilters: [IsNotNull(prsn_gndr_id), IsNotNull(prsn_injry_sev_id), " \
           "EqualTo(prsn_gndr_id,MALE), EqualTo(prsn_injry_sev_id,KILLED)]" in plan
    severe = _plan(jobs.severe_insured_crashes(spark, data_dir))
    assert "vin" not in severe and "veh_make_id" not in severe
    assert "ReadSchema: struct<crash_id:bigint,fin_resp_type_id:string," \
           "veh_dmag_scl_1_id:string,veh_dmag_scl_2_id:string>" in severe


@pytest.mark.parametrize("analysis,others,most", [("ethnicity_by_body_style", "units", 2), ("alcohol_zip_codes", "charges", 3)])
def test_person_rows_move_once_to_meet_their_unit(spark, analysis, others, most):
    persons, other = (read_table(spark, _data("sf0.001"), t) for t in ("persons", others))
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # as for tables too large to broadcast
    try:
        plan = _plan(getattr(analyses, analysis)(persons, other))
    finally:
        spark.conf.set(key, before)
    assert plan.count("Arguments: hashpartitioning(crash_id#") == most


def test_units_with_several_versions_or_no_key_count_by_value(spark):
    persons = spark.createDataFrame(
        [(1, 1, 1, "WHITE", "TX"), (1, 1, 2, "WHITE", None), (1, 1, 3, None, "TX"), (2, 1, 1, "BLACK", "LA"), (None, 1, 1, "ASIAN", "TX"), (3, 1, 1, "ASIAN", "TX")],
        "crash_id long, unit_nbr int, prsn_nbr int, prsn_ethnicity_id string, drvr_lic_state_id string")
    units = spark.createDataFrame(
        [(1, 1, "VAN", "RED", "FORD", 1), (1, 1, "VAN", "RED", "FORD", 2), (1, 1, None, "RED", "OPEL", 1), (1, 1, None, None, "SEAT", 1), (2, 1, "VAN", "RED", None, 1), (None, 1, "BUS", "RED", "FORD", 1)],
        "crash_id long, unit_nbr int, veh_body_styl_id string, veh_color_id string, veh_make_id string, version int")
    styles = analyses.ethnicity_by_body_style(persons, units)
    assert {tuple(r) for r in styles.collect()} == {("VAN", "WHITE", 2), (None, "WHITE", 2)}

    charges = spark.createDataFrame([(1, 1, "Speeding"), (1, 1, "SPEED 90"), (1, 1, "Speeding"), (2, 1, "speed"), (3, 1, "speed")], "crash_id long, unit_nbr int, charge string")
    endorsements = spark.createDataFrame([(1, 1, "A"), (1, 1, "B"), (1, 1, "NONE"), (2, 1, "A"), (3, 1, None)], "crash_id long, unit_nbr int, drvr_lic_endors_id string")
    makes = analyses.speeding_makes(endorsements, charges, units, persons)
    # Two persons of unit 1 have a state; each counts for two charges and two endorsements.
    assert [tuple(r) for r in makes.orderBy("rnk").collect()] == [(1, "FORD", 8), (2, "OPEL", 8), (3, None, 1)]


def test_persons_are_cleaned_once_for_all_risk_factors(spark):
    risks = jobs.injury_risk_factors(spark, _data("sf0.001"))
    assert not [f for f in risks.inputFiles() if "persons.parquet" in f]


def test_risk_factors_of_units_with_several_versions_or_no_key(spark):
    persons = spark.createDataFrame(
        [(1, 1, "KILLED", "MALE"), (1, 1, "NOT INJURED", None), (2, 1, None, "MALE"), (None, 1, "KILLED", "MALE")],
        "crash_id long, unit_nbr int, prsn_injry_sev_id string, prsn_gndr_id string").selectExpr(
        "*", "'WHITE' AS prsn_ethnicity_id", "'FRONT' AS prsn_occpnt_pos_id")
    units = spark.createDataFrame(
        [(1, 1, "VAN", 1), (1, 1, "VAN", 2), (1, 1, None, 1), (2, 1, "VAN", 1), (3, 1, "BUS", 1), (None, 1, "BUS", 1)],
        "crash_id long, unit_nbr int, veh_body_styl_id string, veh_mod_year int").selectExpr(
        "*", "'FORD' AS veh_make_id", "'RED' AS veh_color_id", "'NONE' AS contrib_factr_1_id")
    found = {(r.attribute, r.value): (r.cases, r.hurt) for r in risk.injury_risk_factors(persons, units).collect()}
    assert found == {
        ("prsn_gndr_id", "MALE"): (3, 2), ("prsn_gndr_id", None): (1, 0), ("prsn_ethnicity_id", "WHITE"): (4, 2),
        ("prsn_occpnt_pos_id", "FRONT"): (4, 2), ("veh_body_styl_id", "VAN"): (3, 1), ("veh_body_styl_id", None): (2, 1),
        ("veh_make_id", "FORD"): (3, 1), ("veh_color_id", "RED"): (3, 1), ("contrib_factr_1_id", "NONE"): (3, 1)}


def test_top_k_uses_a_bounded_sort(spark):
    plan = _plan(jobs.top_k_values(spark, _data("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_cleaning_combines_copies_on_the_map_side(spark):
    """One row copied into every input partition, a third of all rows, comes
    out once, and the plan deduplicates before its only shuffle, so each map
    task forwards the copies at most once."""
    ids = spark.range(0, 2400, 1, 8)
    copy = F.col("id") % 3 == 0
    df = ids.select(
        F.when(copy, F.lit(1)).otherwise(F.col("id") % 400).alias("a"),
        F.when(copy | (F.col("id") % 5 == 0), F.lit(None)).otherwise(F.col("id") % 7)
         .cast("int").alias("b"),
        F.when(copy, F.lit("x")).when(F.col("id") % 11 == 0, F.lit(None))
         .otherwise(F.concat(F.lit("v"), (F.col("id") % 13).cast("string"))).alias("c"))
    tree = _plan(clean(df)).split("\n\n")[0]
    order = [n for line in tree.splitlines()
             for n in ("HashAggregate", "Exchange") if n in line]
    assert order == ["HashAggregate", "Exchange", "HashAggregate"]
    rows = [tuple(r) for r in df.collect()]
    got = [tuple(r) for r in clean(df).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, set(rows)))


def test_the_fit_stops_because_it_converged(spark, sf0001):
    from roadstats.plans import model
    from roadstats.sources.tables import load_clean
    data = model.model_input(load_clean(spark, sf0001, "persons"), load_clean(spark, sf0001, "units"))
    assert model.fit(data).stages[-1].summary.totalIterations < model.MAX_ITERATIONS


def test_model_input_is_written_without_dictionaries(spark):
    """Tasks are cut by size on disk; dictionaries would give one task far more rows than it can hold."""
    rows = spark.range(2000).select(F.col("id").alias("crash_id"), F.lit(1).alias("unit_nbr"), F.lit(1).alias("prsn_nbr"),
                                    F.when(F.col("id") % 3 == 0, "KILLED").alias("prsn_injry_sev_id"))
    persons, units = (rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                                    for f in SCHEMAS[t]]) for t in ("persons", "units"))
    files = model.fatality_risk(persons, units).inputFiles()
    assert files
    for file in files:
        meta = pq.read_metadata(file.removeprefix("file://"))
        texts = [c for g in range(meta.num_row_groups) for i in range(meta.num_columns)
                 for c in [meta.row_group(g).column(i)] if c.physical_type == "BYTE_ARRAY"]
        assert not any("DICTIONARY" in e for c in texts for e in c.encodings)
