"""Operators on small tables built here, with NULLs, ties, case and space
variants, repeated rows and one hot key.  Expected values are worked out by
hand or by a brute-force Python version."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from pyspark.sql import functions as F

from roadstats.functions.predicates import (
    age_band, any_in, is_valid_vin, matches, mentions, normalise_text, not_in)
from roadstats.operators.joins import salted_join
from roadstats.operators.ranking import (
    count_order, frequencies, keep_top_values, rank_range, rank_rows, top_value,
    top_value_per_group, top_values)
from roadstats.operators.relations import (
    attach_distinct, count_rows, count_unique, first_per_key)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_matches_is_exact_and_null_fails(spark):
    df = spark.createDataFrame(
        [("MALE", "KILLED"), ("male", "KILLED"), ("MALE", "Killed"), ("MALE ", "KILLED"),
         (None, "KILLED"), ("MALE", None)], "g string, s string")
    assert df.where(matches(g="MALE", s="KILLED")).count() == 1


def test_not_in_drops_null_and_keeps_other_case(spark):
    df = spark.createDataFrame([("NONE",), ("none",), (None,), ("CDL",), ("UNKNOWN",)], "e string")
    assert sorted(r.e for r in df.where(not_in("e", ["NONE", "UNKNOWN", "UNLICENSED"])).collect()) \
        == ["CDL", "none"]


def test_any_in_one_hit_is_enough_even_beside_null(spark):
    levels = ["DAMAGED 5", "DAMAGED 6"]
    df = spark.createDataFrame(
        [("DAMAGED 5", None), (None, "DAMAGED 6"), (None, None), ("NA", "DAMAGED 1"),
         ("damaged 5", None)], "a string, b string")
    assert df.where(any_in(["a", "b"], levels)).count() == 2


def test_mentions_ignores_case_not_width_or_invisible(spark):
    # Made-up charge texts for the test, including a zero-width space and
    # full-width letters.
    texts = ["ALCOHOLIC BEVERAGE", "open container - alcohol", "ALCO\u200bHOL RELATED",
             "\uff21\uff2c\uff23\uff2f\uff28\uff2f\uff2c", None, "alcohol"]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.c for r in df.where(mentions("c", "alcohol")).collect()]
    assert sorted(got) == sorted(["ALCOHOLIC BEVERAGE", "open container - alcohol", "alcohol"])
    upper = df.select(F.upper("c").alias("c"))
    assert upper.where(mentions("c", "alcohol")).count() == len(got)


def test_normalise_text_trims_and_collapses_unicode_space(spark):
    df = spark.createDataFrame(
        [("  failed to control speed  ",), ("SPEED\u00a0OVER  LIMIT",), ("a\u200bb",), (None,)],
        "c string")
    got = [r.n for r in df.select(normalise_text("c").alias("n")).collect()]
    assert got == ["FAILED TO CONTROL SPEED", "SPEED OVER LIMIT", "A\u200bB", None]


def test_vin_shape_and_age_band(spark):
    df = spark.createDataFrame(
        [("1HGCM82633A004352", 0), ("1HGCM82633A00435", 15), ("1HGCM82633A00435I", 16),
         ("UNKNOWN", 24), ("1hgcm82633a004352", 65), (None, None)], "v string, age int")
    out = df.select(is_valid_vin("v").alias("ok"), age_band("age").alias("b")).collect()
    assert [r.ok for r in out] == [True, False, False, False, False, None]
    assert [r.b for r in out] == ["0-15", "0-15", "16-24", "16-24", "65+", "unknown"]


def test_ranking_breaks_ties_by_value_with_null_last(spark):
    vals = ["B"] * 3 + ["A"] * 3 + [None] * 3 + ["C"] * 2 + ["c"] * 2 + ["D"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    top = _rows(top_values(df, "v", 4))
    assert top == [(1, "A", 3), (2, "B", 3), (3, None, 3), (4, "C", 2)]
    assert _rows(rank_range(df, "v", 3, 5)) == [(3, None, 3), (4, "C", 2), (5, "c", 2)]
    assert _rows(top_value(df, "v")) == [("A", 3)]
    assert top_value(df.where("false"), "v").count() == 0


def test_rank_rows_matches_sorted_python(spark):
    rng = random.Random(7)
    data = [(f"k{i:04d}" if i % 17 else None, rng.randint(1, 20)) for i in range(2000)]
    df = spark.createDataFrame(data, "v string, n int").repartition(7)
    ranked = rank_rows(df, count_order(["v"])).orderBy("rnk").collect()
    expect = sorted(data, key=lambda r: (-r[1], r[0] is None, r[0] or ""))
    assert [r.rnk for r in ranked] == list(range(1, len(data) + 1))
    assert [(r.v, r.n) for r in ranked] == expect


def test_keep_top_values_null_takes_a_place_but_never_matches(spark):
    vals = [None] * 5 + ["RED"] * 4 + ["BLU"] * 3 + ["GRN"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, c string")
    kept = keep_top_values(df, "c", 2)
    assert kept.columns == ["id", "c"]
    assert sorted(r.c for r in kept.collect()) == ["RED"] * 4


def test_top_value_per_group_handles_null_group_and_ties(spark):
    rows = [("F", "RED"), ("F", "BLU"), ("F", "BLU"), ("F", "RED"), (None, None), (None, None),
            (None, "WHI"), ("T", None), ("T", None), ("T", "BLK")]
    df = spark.createDataFrame(rows, "make string, colour string")
    got = sorted(_rows(top_value_per_group(df, "make", "colour")), key=str)
    assert got == sorted([("F", "BLU", 2), (None, None, 2), ("T", None, 2)], key=str)


def test_first_per_key_orders_nulls_last(spark):
    rows = [(1, 2, "B"), (1, 1, None), (1, 1, "Z"), (2, 3, None), (3, 1, "a"), (3, 1, "A")]
    df = spark.createDataFrame(rows, "crash_id long, unit_nbr int, charge string")
    got = sorted(_rows(first_per_key(df, ["crash_id"], ["unit_nbr", "charge"])))
    assert got == [(1, 1, "Z"), (2, 3, None), (3, 1, "A")]


def test_counts_treat_null_as_value(spark):
    df = spark.createDataFrame([("1",), (None,), ("1",), (" 1",), (None,)], "z string")
    assert count_rows(df).first().n == 5
    assert count_unique(df, "z").first().n == 3
    assert count_rows(df.where("false")).first().n == 0
    assert dict(_rows(frequencies(df, "z"))) == {"1": 2, None: 2, " 1": 1}


def test_attach_distinct_equals_join_then_distinct(spark):
    left = spark.createDataFrame(
        [(1, 1, "a"), (1, 1, "b"), (1, 2, "c"), (2, 1, "d"), (None, 1, "e")],
        "crash_id long, unit_nbr int, p string")
    right = spark.createDataFrame(
        [(1, 1, "X", "u1"), (1, 1, "X", "u2"), (1, 1, "Y", "u3"), (1, 2, None, "u4"),
         (1, 2, None, "u5"), (None, 1, "Z", "u6")],
        "crash_id long, unit_nbr int, make string, other string")
    got = Counter(_rows(attach_distinct(left, right, ["crash_id", "unit_nbr"], ["make"])))
    brute = Counter(_rows(left.join(right, ["crash_id", "unit_nbr"])
                          .select("crash_id", "unit_nbr", "p", "make").distinct()))
    assert got == brute
    assert got == Counter([(1, 1, "a", "X"), (1, 1, "a", "Y"), (1, 1, "b", "X"),
                           (1, 1, "b", "Y"), (1, 2, "c", None)])


def test_salted_join_equals_plain_join_with_a_hot_key(spark):
    rng = random.Random(3)
    big = [(10000001 if i % 3 == 0 else rng.randint(1, 200), i) for i in range(3000)]
    other = [(10000001, f"note{i}") for i in range(4)] + \
            [(rng.randint(1, 200), f"n{i}") for i in range(300)] + [(None, "orphan")]
    b = spark.createDataFrame(big, "crash_id long, unit_nbr int")
    o = spark.createDataFrame(other, "crash_id long, damaged_property string")
    salted = salted_join(b, o, ["crash_id"], hot_share=0.05, salt_buckets=8)
    assert salted.columns == ["crash_id", "unit_nbr", "damaged_property"]
    plain = b.join(o, "crash_id")
    assert Counter(_rows(salted)) == Counter(_rows(plain))
    assert salted.where(F.col("crash_id") == 10000001).count() == 1000 * 4


def test_ranking_is_independent_of_partitioning_and_row_order(spark):
    base = [(v,) for v in itertools.chain(["X"] * 5, ["Y"] * 5, [None] * 5, ["Z"] * 4)]
    a = spark.createDataFrame(base, "v string").repartition(1)
    shuffled = base[:]
    random.Random(1).shuffle(shuffled)
    b = spark.createDataFrame(shuffled, "v string").repartition(5)
    assert _rows(top_values(a, "v", 3)) == _rows(top_values(b, "v", 3)) == \
        [(1, "X", 5), (2, "Y", 5), (3, None, 5)]


def test_salted_join_handles_a_key_hot_only_on_the_other_side(spark):
    rng = random.Random(4)
    big = [(rng.randint(1, 300), i) for i in range(2000)] + [(777, -1), (777, -2)]
    other = [(777, f"note{i}") for i in range(900)] + [(rng.randint(1, 300), f"n{i}") for i in range(600)]
    b = spark.createDataFrame(big, "crash_id long, unit_nbr int")
    o = spark.createDataFrame(other, "crash_id long, damaged_property string")
    salted = salted_join(b, o, ["crash_id"], hot_share=0.05, salt_buckets=8)
    assert Counter(_rows(salted)) == Counter(_rows(b.join(o, "crash_id")))
    assert salted.where(F.col("crash_id") == 777).count() == 2 * 900
