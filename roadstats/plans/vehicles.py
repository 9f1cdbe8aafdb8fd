"""Vehicles across crashes: groups of linked crashes, and the history of each vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.predicates import is_valid_vin
from roadstats.operators.graph import connected_components
from roadstats.operators.joins import salted_join
from roadstats.session import materialize

REPEAT_VEHICLE_GROUPS_SQL = """
WITH RECURSIVE v AS (
  SELECT DISTINCT crash_id, vin FROM units
  WHERE vin IS NOT NULL AND regexp_full_match(vin, '[A-HJ-NPR-Z0-9]{17}')
), e AS (
  SELECT DISTINCT x.crash_id AS src, y.crash_id AS dst FROM v x JOIN v y USING (vin)
), reach(node, lbl) AS (
  SELECT src, dst FROM e
  UNION
  SELECT reach.node, e.dst FROM reach JOIN e ON reach.lbl = e.src
)
SELECT node AS crash_id, min(lbl) AS group_id FROM reach GROUP BY node
"""


def repeat_vehicle_groups(units: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Crashes linked, directly or through other crashes, by a shared valid
    vehicle identification number: ``crash_id, group_id`` (the smallest
    crash of its group) for every crash with a valid vin.

    Each vin links its crashes to the vin's smallest crash (a star, not all
    pairs), then the components of the crash graph are found.  A vin seen in
    a large share of crashes is split over several tasks when its crashes
    meet its smallest crash.  The distinct (vin, crash) pairs are written
    once, since finding hot vins, the join and the node list all read them.
    Repeated rows do not matter, so ``units`` may be raw.
    """
    seen = materialize(units.where(is_valid_vin("vin"))
                       .select("vin", "crash_id").distinct(), "vin_crashes")
    first = seen.groupBy("vin").agg(F.min("crash_id").alias("b"))
    edges = (salted_join(seen, first, ["vin"], hot_share=hot_share)
             .select(F.col("crash_id").alias("a"), "b")
             .where(F.col("a") != F.col("b")))
    nodes = seen.select(F.col("crash_id").alias("node"))
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("crash_id"), F.col("component").alias("group_id"))


#: Damage scale codes from none to worst; the place in the list is the level.
DAMAGE_LEVELS = ("NO DAMAGE", "DAMAGED 1 MINIMUM", "DAMAGED 2", "DAMAGED 3", "DAMAGED 4", "DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")

_LEVEL_SQL = "CASE {} " + " ".join(f"WHEN '{code}' THEN {level}" for level, code in enumerate(DAMAGE_LEVELS)) + " END"
VEHICLE_HISTORIES_SQL = f"""
WITH v AS (SELECT * FROM (SELECT DISTINCT * FROM units) u WHERE regexp_full_match(vin, '[A-HJ-NPR-Z0-9]{{17}}')),
c AS (SELECT vin, crash_id, min(crash_ts) AS crash_ts,
             max(greatest({_LEVEL_SQL.format("veh_dmag_scl_1_id")}, {_LEVEL_SQL.format("veh_dmag_scl_2_id")})) AS damage FROM v GROUP BY vin, crash_id),
m AS (SELECT vin, count(DISTINCT veh_make_id) FILTER (WHERE veh_make_id NOT IN ('NA', 'UNKNOWN')) AS makes FROM v GROUP BY vin)
SELECT vin, crash_id, crash_ts, row_number() OVER h AS crash_no,
       CAST(floor((epoch_us(crash_ts) - epoch_us(lag(crash_ts) OVER h)) / 86400000000) AS BIGINT) AS days_since_last, damage,
       max(damage) OVER (PARTITION BY vin ORDER BY crash_ts NULLS LAST, crash_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS worst_before, makes
FROM c JOIN m USING (vin) WINDOW h AS (PARTITION BY vin ORDER BY crash_ts NULLS LAST, crash_id)
"""


def vehicle_histories(units: DataFrame) -> DataFrame:
    """The crashes of each vehicle in order: ``vin, crash_id, crash_ts, crash_no,
    days_since_last, damage, worst_before, makes``.

    ``damage`` is the highest level in either damage scale, ``worst_before`` the highest
    in earlier crashes, and ``makes`` counts the different makes recorded for the number:
    several hint at a mistyped one.  Units are reduced to a row for each vehicle and crash
    before a vehicle's crashes are put in order.
    """
    level = F.create_map(*[F.lit(x) for place, code in enumerate(DAMAGE_LEVELS) for x in (code, place)])
    valid = units.where(is_valid_vin("vin"))
    damage = F.greatest(*[F.try_element_at(level, c) for c in (F.col("veh_dmag_scl_1_id"), F.col("veh_dmag_scl_2_id"))])
    crashes = valid.groupBy("vin", "crash_id").agg(F.min("crash_ts").alias("crash_ts"), F.max(damage).alias("damage"))
    named = F.when(~F.col("veh_make_id").isin("NA", "UNKNOWN"), F.col("veh_make_id"))
    makes = valid.select("vin", named.alias("make")).distinct().groupBy("vin").agg(F.count("make").alias("makes"))
    history = Window.partitionBy("vin").orderBy(F.asc_nulls_last("crash_ts"), "crash_id")
    since = F.unix_micros("crash_ts") - F.unix_micros(F.lag("crash_ts").over(history))
    return crashes.join(makes, "vin").select(
        "vin", "crash_id", "crash_ts", F.row_number().over(history).cast("bigint").alias("crash_no"), F.floor(since / 86_400_000_000).alias("days_since_last"),
        "damage", F.max("damage").over(history.rowsBetween(Window.unboundedPreceding, -1)).alias("worst_before"), "makes")
