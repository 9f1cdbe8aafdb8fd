"""Connected components against a union-find, and the approximate figures
against exact ones within their stated error."""

from __future__ import annotations

import os
import random

import duckdb
from pyspark.sql import functions as F

from roadstats.operators.graph import connected_components
from roadstats.plans import estimates
from roadstats.plans.vehicles import repeat_vehicle_groups
from roadstats.sources.tables import TABLES, load_clean, read_table, table_path


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def _components(spark, nodes, edges):
    n = spark.createDataFrame([(x,) for x in nodes], "node long")
    e = spark.createDataFrame(edges, "a long, b long")
    return {r.node: r.component for r in connected_components(n, e).collect()}


def test_components_of_long_chain_star_and_isolated_nodes(spark):
    chain = [(i, i + 1) for i in range(1, 300)]             # one long path
    star = [(1000, 1000 + k) for k in range(1, 50)]         # a hub
    shuffled = list(reversed([(5000 + i, 5000 + i - 1) for i in range(1, 40)]))
    nodes = sorted({x for e in chain + star + shuffled for x in e} | {9000, 9001})
    edges = chain + star + shuffled + [(7, 7)]
    assert _components(spark, nodes, edges) == _union_find(nodes, edges)


def test_components_of_random_graphs(spark):
    rng = random.Random(11)
    for _ in range(3):
        nodes = list(range(1, 400))
        edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(250)]
        assert _components(spark, nodes, edges) == _union_find(nodes, edges)


def test_repeat_vehicle_groups_link_through_shared_vins(spark):
    # Made-up vehicle numbers for the test: V1 links crashes 3 and 1, V2
    # links 1 and 9, V3 stands alone; malformed and NULL numbers link nothing.
    rows = [(3, "1HGCM82633A000001"), (1, "1HGCM82633A000001"), (1, "1HGCM82633A000002"),
            (9, "1HGCM82633A000002"), (20, "1HGCM82633A000003"), (21, "UNKNOWN"),
            (22, "UNKNOWN"), (23, None), (9, "1HGCM82633A000002")]
    units = spark.createDataFrame(rows, "crash_id long, vin string")
    got = {r.crash_id: r.group_id for r in repeat_vehicle_groups(units).collect()}
    assert got == {1: 1, 3: 1, 9: 1, 20: 20}


def _exact(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con.execute(sql).fetchall()


def test_approx_distinct_crashes_within_five_percent(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = estimates.approx_distinct_crashes({t: read_table(spark, data_dir, t) for t in TABLES})
    for row in got.collect():
        exact = _exact(data_dir, f"SELECT count(DISTINCT crash_id) FROM {row.tbl}")[0][0]
        assert abs(row.crashes - exact) <= 0.05 * exact


def test_heavy_zip_codes_bounds(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.drvr_zip: r.n for r in estimates.heavy_zip_codes(load_clean(spark, data_dir, "persons")).collect()}
    exact = dict(_exact(data_dir, "SELECT drvr_zip, count(*) FROM (SELECT DISTINCT * FROM persons) "
                                  "WHERE drvr_zip IS NOT NULL GROUP BY 1"))
    total = _exact(data_dir, "SELECT count(*) FROM (SELECT DISTINCT * FROM persons)")[0][0]
    assert got
    for z, n in exact.items():
        if n >= 0.01 * total:
            assert z in got
        if n < 0.005 * total:
            assert z not in got
    for z, n in got.items():
        assert abs(n - exact[z]) <= 0.005 * total


def test_age_quartiles_rank_error_within_one_percent(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    persons = load_clean(spark, data_dir, "persons")
    got = estimates.approx_age_quartiles(persons).collect()
    ages = {}
    for r in persons.select("prsn_injry_sev_id", "prsn_age").collect():
        ages.setdefault(r.prsn_injry_sev_id, []).append(r.prsn_age)
    assert {r.prsn_injry_sev_id for r in got} == set(ages)
    for r in got:
        values = sorted(a for a in ages[r.prsn_injry_sev_id] if a is not None)
        m = len(values)
        for frac, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            if m == 0:
                assert q is None
                continue
            assert q in values
            lo = sum(1 for v in values if v < q)
            hi = sum(1 for v in values if v <= q)
            target = frac * m
            assert lo - 0.01 * m - 1 <= target <= hi + 0.01 * m + 1


def test_quartiles_of_group_without_ages_are_null(spark):
    df = spark.createDataFrame([("A", None), ("A", None), ("B", 30)],
                               "prsn_injry_sev_id string, prsn_age int")
    got = {r.prsn_injry_sev_id: (r.q25, r.q50, r.q75)
           for r in estimates.approx_age_quartiles(df).collect()}
    assert got == {"A": (None, None, None), "B": (30, 30, 30)}
    assert df.where(F.col("prsn_age").isNull()).count() == 2


def test_repeat_vehicle_groups_with_a_hot_vehicle_number(spark):
    # Made-up vehicle numbers for the test: one vin appears in 300 crashes,
    # and a second vin chains crash 299 to crash 5000.
    hot = "1HGCM82633A000009"
    rows = [(c, hot) for c in range(1, 301)] + [(299, "1HGCM82633A000010"),
                                                (5000, "1HGCM82633A000010"), (6000, "1HGCM82633A000011")]
    units = spark.createDataFrame(rows, "crash_id long, vin string")
    got = {r.crash_id: r.group_id for r in
           repeat_vehicle_groups(units, hot_share=0.1).collect()}
    assert got == {**{c: 1 for c in range(1, 301)}, 5000: 1, 6000: 6000}
