"""The eight analyses on a small export whose answers are worked out by hand.

The rows are made up for the test.  They hold a repeated row, a NULL key, ties,
a lower-case code, NULL groups and charges with equal texts.
"""

from __future__ import annotations

import pytest

from roadstats.plans import jobs
from roadstats.sources.tables import SCHEMAS

PERSONS = ("crash_id unit_nbr prsn_nbr prsn_gndr_id prsn_injry_sev_id prsn_ethnicity_id drvr_lic_state_id drvr_zip", [
    (1, 1, 1, "MALE", "KILLED", "E1", "TX", "02134"),
    (1, 1, 1, "MALE", "KILLED", "E1", "TX", "02134"),
    (1, 2, 1, "MALE", "KILLED", "E2", "TX", None),
    (2, 1, 1, "FEMALE", "POSSIBLE INJURY", "E2", "TX", "75001"),
    (2, 1, 2, "FEMALE", "NOT INJURED", "E1", "OK", "75002"),
    (3, 1, 1, "male", "KILLED", None, None, None),
    (4, 1, 1, "UNKNOWN", "NOT INJURED", "E1", "TX", "75001"),
    (None, 1, 1, "MALE", "KILLED", "E1", "TX", "75001")])
UNITS = ("crash_id unit_nbr veh_body_styl_id veh_make_id veh_color_id veh_dmag_scl_1_id veh_dmag_scl_2_id fin_resp_type_id", [
    (1, 1, "MOTORCYCLE", "M1", "RED", "DAMAGED 5", None, "NA"),
    (1, 2, "POLICE MOTORCYCLE", "M2", "BLUE", None, "DAMAGED 7 HIGHEST", "POLICY"),
    (2, 1, "VAN", "M1", "RED", "DAMAGED 4", "DAMAGED 4", "POLICY"),
    (3, 1, None, "M3", "RED", "DAMAGED 6", None, None),
    (4, 1, "PICKUP", "M4", None, "DAMAGED 6", None, "POLICY"),
    (5, 1, "MOTORCYCLE", "M5", "RED", None, "DAMAGED 5", "NA")])
CHARGES = ("crash_id unit_nbr charge citation_nbr", [
    (1, 1, "SPEEDING", "T1"), (1, 1, "Alcohol in vehicle", "T2"), (1, 1, "Alcohol in vehicle", "T3"),
    (1, 2, "MINOR WITH ALCOHOL", "T4"), (1, 2, "SPEEDING", "T5"), (2, 1, "UNSAFE SPEED, ALCOHOL", "T6"),
    (3, 1, "SPEEDING", "T7"), (3, 1, None, "T8"), (4, 1, "SPEEDING", "T9")])
ENDORSEMENTS = ("crash_id unit_nbr drvr_lic_endors_id", [
    (1, 1, "TANK"), (1, 1, "HAZMAT"), (1, 2, "NONE"), (1, 2, None), (2, 1, "TANK"), (3, 1, "TANK"), (4, 1, "TANK")])
DAMAGES = ("crash_id damaged_property", [
    (1, "No Damage to fence"), (1, "POLE"), (2, "NO DAMAGE"), (3, "NO DAMAGE"), (5, "NO DAMAGES")])
TABLES = {"persons": PERSONS, "units": UNITS, "charges": CHARGES, "endorsements": ENDORSEMENTS, "damages": DAMAGES}


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("export")
    for name, (columns, rows) in TABLES.items():
        named = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        whole = [tuple(row.get(c) for c in SCHEMAS[name].names) for row in named]
        spark.createDataFrame(whole, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job, expected", [
    (jobs.male_fatalities, [(3,)]),
    (jobs.two_wheeler_charges, [(5,)]),
    (jobs.top_state_for_females, [("OK", 1)]),
    (jobs.injury_makes_ranked, []),
    (jobs.ethnicity_by_body_style, [
        ("MOTORCYCLE", "E1", 1), ("PICKUP", "E1", 1), ("POLICE MOTORCYCLE", "E2", 1), ("VAN", "E1", 1), (None, None, 1)]),
    (jobs.alcohol_zip_codes, [(1, "02134", 1), (2, "75001", 1), (3, "75002", 1), (4, None, 1)]),
    (jobs.severe_insured_crashes, [(2,)]),
    (jobs.speeding_makes, [(1, "M1", 4)]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_worked_answers(spark, export, job, expected):
    found = [tuple(row) for row in job(spark, export).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
