"""One job per query: each takes ``(spark, data_dir)``, reads the export
tables of ``data_dir`` (one Parquet file per table), cleans them and returns
the lazy result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.plans import analyses as A
from roadstats.plans import columns as C
from roadstats.plans import estimates as E
from roadstats.plans import model as M
from roadstats.plans import overlaps as T
from roadstats.plans import profiles as P
from roadstats.plans import quality as Q
from roadstats.plans import risk as R
from roadstats.plans import table_operations as O
from roadstats.plans import timeliness as L
from roadstats.plans import vehicles as V
from roadstats.plans.archive import write_archive
from roadstats.plans.release import release_persons
from roadstats.session import materialize, output_dir, run_dir
from roadstats.sources.tables import TABLES, load_clean, read_table
from roadstats.streaming import streams as S


def _clean(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_clean(spark, data_dir, n) for n in names]


# The eight analyses and their variants --------------------------------------

def male_fatalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.male_fatalities(*_clean(spark, data_dir, "persons"))


def male_fatality_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.male_fatality_crashes(read_table(spark, data_dir, "persons"))


def two_wheeler_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.two_wheeler_charges(*_clean(spark, data_dir, "units", "charges"))


def booked_two_wheelers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.booked_two_wheelers(read_table(spark, data_dir, "units"),
                                 read_table(spark, data_dir, "charges"))


def top_state_for_females(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_state_for_females(*_clean(spark, data_dir, "persons"))


def top_state_for_female_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_state_for_female_crashes(read_table(spark, data_dir, "persons"))


def injury_makes_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.injury_makes_ranked(*_clean(spark, data_dir, "persons"),
                                 read_table(spark, data_dir, "units"))


def injury_makes_ranked_5_to_15(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.injury_makes_ranked(*_clean(spark, data_dir, "persons"),
                                 read_table(spark, data_dir, "units"), first=5, last=15)


def ethnicity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ethnicity_by_body_style(*_clean(spark, data_dir, "persons"),
                                     read_table(spark, data_dir, "units"))


def alcohol_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alcohol_zip_codes(*_clean(spark, data_dir, "persons"),
                               read_table(spark, data_dir, "charges"))


def alcohol_crash_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alcohol_crash_zip_codes(read_table(spark, data_dir, "persons"),
                                     read_table(spark, data_dir, "charges"))


def charged_person_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.charged_person_zip_codes(load_clean(spark, data_dir, "persons"),
                                      read_table(spark, data_dir, "charges"))


def severe_insured_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.severe_insured_crashes(read_table(spark, data_dir, "units"),
                                    read_table(spark, data_dir, "damages"))


def speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    e, c = read_table(spark, data_dir, "endorsements"), read_table(spark, data_dir, "charges")
    u, p = _clean(spark, data_dir, "units", "persons")
    return A.speeding_makes(e, c, u, p)


# Single operators ---------------------------------------------------------------

def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.project_columns(*_clean(spark, data_dir, "units"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_equals(*_clean(spark, data_dir, "persons"))


def filter_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_sql(*_clean(spark, data_dir, "persons"))


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_in(*_clean(spark, data_dir, "units"))


def filter_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_not_in(*_clean(spark, data_dir, "endorsements"))


def filter_any_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_any_in(*_clean(spark, data_dir, "units"))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.filter_not_null(*_clean(spark, data_dir, "units"))


def text_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.text_contains(*_clean(spark, data_dir, "charges"))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.dedup_rows(read_table(spark, data_dir, "damages"))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.count_rows(*_clean(spark, data_dir, "persons"))


def join_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.join_composite_key(*_clean(spark, data_dir, "units", "charges"))


def join_single_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.join_single_key(*_clean(spark, data_dir, "units", "damages"))


def join_attach_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.join_attach_distinct(*_clean(spark, data_dir, "persons"),
                                  read_table(spark, data_dir, "units"))


def join_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    p = load_clean(spark, data_dir, "persons")
    u, c, e = (read_table(spark, data_dir, n) for n in ("units", "charges", "endorsements"))
    return O.join_chain(p, u, c, e)


def semi_join_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    units = materialize(load_clean(spark, data_dir, "units"), "clean_units")  # ranked, then filtered
    return O.semi_join_top_values(units)


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.group_count(*_clean(spark, data_dir, "persons"))


def group_count_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.group_count_multi(*_clean(spark, data_dir, "units"))


def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.count_distinct(read_table(spark, data_dir, "persons"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.dedup_by_key(read_table(spark, data_dir, "charges"))


def top_value_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_value_per_group(*_clean(spark, data_dir, "units"))


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.sort_by_count(*_clean(spark, data_dir, "units"))


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.sort_multi_key(*_clean(spark, data_dir, "units"))


def top_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_value(*_clean(spark, data_dir, "units"))


def top_k_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.top_k_values(*_clean(spark, data_dir, "units"))


def rank_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.rank_range(*_clean(spark, data_dir, "units"))


# Profiles ---------------------------------------------------------------------------

def fatalities_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fatalities_by_make(load_clean(spark, data_dir, "persons"),
                                read_table(spark, data_dir, "units"))


def injury_severity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.injury_severity_by_body_style(load_clean(spark, data_dir, "persons"),
                                           read_table(spark, data_dir, "units"))


def crash_person_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.crash_person_counts(load_clean(spark, data_dir, "persons"))


def alcohol_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.alcohol_crash_count(read_table(spark, data_dir, "charges"))


def speeding_driver_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.speeding_driver_states(load_clean(spark, data_dir, "persons"),
                                    read_table(spark, data_dir, "charges"))


def top_make_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_make_per_state(load_clean(spark, data_dir, "persons"),
                                read_table(spark, data_dir, "units"))


def top_charge_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_charge_per_body_style(*_clean(spark, data_dir, "units", "charges"))


def units_per_crash_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.units_per_crash_histogram(read_table(spark, data_dir, "units"))


def charges_per_unit_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.charges_per_unit_top(load_clean(spark, data_dir, "charges"))


def uninsured_severe_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.uninsured_severe_units(load_clean(spark, data_dir, "units"))


def restriction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.restriction_profile(load_clean(spark, data_dir, "restrictions"))


def endorsement_profile_of_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.endorsement_profile_of_speeders(read_table(spark, data_dir, "charges"),
                                             read_table(spark, data_dir, "endorsements"))


def crashes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.crashes_per_month(read_table(spark, data_dir, "units"))


def unlicensed_driver_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.unlicensed_driver_severity(load_clean(spark, data_dir, "persons"))


def charge_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.charge_text_counts(load_clean(spark, data_dir, "charges"))


def killed_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.killed_by_age_band(load_clean(spark, data_dir, "persons"))


def fatalities_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fatalities_by_hour(read_table(spark, data_dir, "units"),
                                load_clean(spark, data_dir, "persons"))


def death_delay_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.death_delay_bands(load_clean(spark, data_dir, "persons"),
                               read_table(spark, data_dir, "units"))


def worst_injury_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.worst_injury_per_crash(load_clean(spark, data_dir, "persons"))


def crash_severity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.crash_severity_profile(load_clean(spark, data_dir, "persons"))


def fatal_crash_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fatal_crash_factors(load_clean(spark, data_dir, "units"),
                                 read_table(spark, data_dir, "persons"))


def crash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the per-crash summary, writes it as a table (replacing an
    earlier run) and returns the written table."""
    summary = P.crash_summary(*_clean(spark, data_dir, "units", "persons", "charges"))
    path = output_dir(spark, "crash_summary", data_dir)
    summary.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def injury_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.injury_risk_factors(load_clean(spark, data_dir, "persons"), read_table(spark, data_dir, "units"))


def late_report_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.late_report_share(read_table(spark, data_dir, "units"), read_table(spark, data_dir, "receipts"))


def expected_crash_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.expected_crash_counts(read_table(spark, data_dir, "units"), read_table(spark, data_dir, "receipts"))


def public_person_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the person records that may be published, with a report of how many
    are withheld, and returns the released ones."""
    return release_persons(load_clean(spark, data_dir, "persons"), output_dir(spark, "public_person_release", data_dir))


def charges_made_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.charges_made_together(read_table(spark, data_dir, "charges"))


def alcohol_evidence_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.alcohol_evidence_overlap(*(read_table(spark, data_dir, t) for t in ("units", "persons", "charges")))


def monthly_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores every clean table by month of the crash and returns what each month holds."""
    return write_archive({t: read_table(spark, data_dir, t) for t in TABLES}, output_dir(spark, "monthly_archive", data_dir))


# Validation ---------------------------------------------------------------------------

def orphan_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the orphan person rows to a quarantine table and returns it."""
    orphans = Q.orphan_person_rows(load_clean(spark, data_dir, "persons"),
                                   read_table(spark, data_dir, "units"))
    path = output_dir(spark, "orphan_person_rows", data_dir)
    orphans.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def code_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.code_spelling_variants({t: load_clean(spark, data_dir, t) for t in ("persons", "units", "endorsements", "restrictions")})


def person_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.person_key_conflicts(load_clean(spark, data_dir, "persons"))


def invalid_vin_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits clean units into a valid table and a quarantine table and
    returns the quarantined rows with their reason."""
    _, quarantine = Q.write_vin_quarantine(load_clean(spark, data_dir, "units"),
                                           output_dir(spark, "units_by_vin", data_dir))
    return spark.read.parquet(quarantine).select("crash_id", "unit_nbr", "vin", "reason")


# Streams --------------------------------------------------------------------------------
# Each runs its stream over the table's files in ``data_dir`` until every
# file is processed and returns the final result.  State, sink and checkpoint
# lie in the run folder, so a stream that was stopped goes on where it was.

def streaming_person_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "person_dedup")
    persons = S.export_stream(spark, data_dir, "persons")
    q = S.start_distinct_rows(persons, f"{run}/rows", f"{run}/checkpoint")
    S.run_to_end(q)
    return spark.read.schema(persons.schema).parquet(f"{run}/rows")


def streaming_fatality_count(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "fatality_count")
    counts = S.male_fatality_counts(S.export_stream(spark, data_dir, "persons"))
    S.run_to_end(S.start_running_counts(counts, f"{run}/counts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/counts")


def streaming_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "state_counts")
    counts = S.state_counts(S.export_stream(spark, data_dir, "persons"))
    S.run_to_end(S.start_running_counts(counts, f"{run}/counts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/counts")


def streaming_crashes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "crashes_per_day")
    units = S.export_stream(spark, data_dir, "units")
    S.run_to_end(*S.crashes_per_day(spark, units, f"{run}/counts", f"{run}/checkpoint"))
    return S.read_day_counts(spark, f"{run}/counts")


def streaming_charge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "charge_alerts")
    charges = S.export_stream(spark, data_dir, "charges")
    S.run_to_end(S.start_charge_alerts(charges, f"{run}/alerts", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/alerts").select(*charges.columns, "kind")


def streaming_fatality_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_dir(spark, "fatality_notices")
    notices = S.fatality_notices(S.export_stream(spark, data_dir, "persons"), S.export_stream(spark, data_dir, "units"))
    S.run_to_end(S.start_notices(notices, f"{run}/notices", f"{run}/checkpoint"))
    return spark.read.schema(notices.schema).parquet(f"{run}/notices")


# Vehicles, estimates and the risk model ----------------------------------------------------

def repeat_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.repeat_vehicle_groups(read_table(spark, data_dir, "units"))


def vehicle_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the crash history of every vehicle as a table and returns it."""
    path = output_dir(spark, "vehicle_histories", data_dir)
    V.vehicle_histories(load_clean(spark, data_dir, "units")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def approx_distinct_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_distinct_crashes({t: read_table(spark, data_dir, t) for t in TABLES})


def approx_top_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.heavy_zip_codes(load_clean(spark, data_dir, "persons"))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_age_quartiles(load_clean(spark, data_dir, "persons"))


def fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fatality_risk(load_clean(spark, data_dir, "persons"),
                           load_clean(spark, data_dir, "units"))
