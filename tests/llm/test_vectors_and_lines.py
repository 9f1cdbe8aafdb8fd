"""Whitening, hard negatives and repeated lines against plain versions."""

from __future__ import annotations

import math
import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstats.llm import hard_negatives, jobs, lines, whitening
from roadstats.llm.vectors import fixed_point


def test_fixed_point_keeps_only_finite_vectors(spark):
    rows = [(1, [0.5, -0.26]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [])]
    got = spark.createDataFrame(rows, "id int, v array<float>").select("id", fixed_point("v", 4).alias("x")).collect()
    assert {r.id: r.x for r in got} == {1: [2, -2], 2: None, 3: None, 4: None, 5: None, 6: []}


# Whitening --------------------------------------------------------------------

def _vectors(seed: int, n: int, width: int, offset: int = 0) -> list[tuple[int, list[int]]]:
    made = np.random.default_rng(seed)
    mix = made.normal(size=(width, width)) * np.arange(1, width + 1)
    return [(i, [int(v) + offset for v in row]) for i, row in enumerate(np.floor(made.normal(size=(n, width)) @ mix * 100))]


@pytest.mark.parametrize("offset", [0, 10**9])
def test_whitening_equals_a_plain_computation(spark, offset):
    rows = _vectors(3, 400, 6, offset)
    x = np.array([v for _, v in rows], dtype=object)
    n, total = len(x), x.sum(0)
    centred = (x * n - total).astype(float) / n
    values, _ = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").repartition(5), components=4).collect()
    assert len(got) == 4 * n
    for r in got:
        assert r.n == n and r.identity_error < 1e-9
        assert int(r.deviation) == int(((x[r.vec_id] * n - total) ** 2).sum())
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    white = np.zeros((n, 4))
    for r in got:
        white[r.vec_id, r.component - 1] = r.whitened
    assert np.allclose(white.T @ white / n, np.eye(4), atol=1e-8)
    # The components span the directions of greatest variance, so they rebuild the projections on them.
    top = np.linalg.eigh(centred.T @ centred / n)[1][:, ::-1][:, :4]
    assert np.allclose(np.abs((centred @ top / np.sqrt(values[::-1][:4])).T @ white / n), np.eye(4), atol=1e-6)


def test_whitening_of_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (None, [3, 5]), (4, None), (5, [None, 1]), (6, [7]), (7, []), (8, [0, 9])]
    frame = spark.createDataFrame(rows, "vec_id int, vector array<int>").withColumn("component", F.lit("mine"))
    got = whitening.whiten(frame).collect()
    assert sorted((r.vec_id or 0, r.component) for r in got) == sorted(2 * [(1, 1), (1, 2)] + [(0, 1), (0, 2), (8, 1), (8, 2)])
    assert {r.n for r in got} == {4}
    for same in ([], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])]):
        assert whitening.whiten(spark.createDataFrame(same, "vec_id int, vector array<int>")).collect() == []


# Hard negatives -----------------------------------------------------------------

def _plain_negatives(rows, low=50, high=95):
    rows = [(i, label, np.array(v), anchor) for i, label, v, anchor in rows if i is not None and label is not None and v is not None and None not in v]
    out = set()
    for a, label, v, anchor in rows:
        if not anchor:
            continue
        scored = sorted((-int(v @ w), i, other) for i, other, w, _ in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:5]:
            fits = [(n, i) for n, i, other in scored if other != label and 100 * -n >= low * -s and 100 * -n <= high * -s]
            out |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("spread,portion", [(2, 8192), (300, 8192), (300, 7), (10**8, 8192)])
def test_hard_negatives_equal_all_pairs(spark, spread, portion):
    """Small numbers tie often, large ones do not; the largest leave exact floating point."""
    made = random.Random(spread)
    centres = [[made.randint(-spread, spread) for _ in range(6)] for _ in range(5)]
    rows = []
    for i in range(400):
        centre = made.choice(centres)
        rows.append((i, made.randint(0, 3), [c + made.randint(-spread // 2, spread // 2) for c in centre], i % 10 == 0))
    rows += [(1000 + i, 1, rows[3][2], i == 5) for i in range(150)]  # a group of equal vectors
    frame = spark.createDataFrame(rows, "vec_id bigint, label int, vector array<bigint>, anchor boolean").repartition(6)
    got = hard_negatives.mine_hard_negatives(frame, portion=portion)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == _plain_negatives(rows)


def test_hard_negatives_of_odd_rows(spark):
    rows = [(0, 1, [4, 0], True), (1, 1, [5, 0], None), (1, 1, [5, 0], None), (2, 2, [3, 0], False), (3, 2, [9, 0], False),
            (None, 2, [3, 0], True), (4, None, [3, 0], True), (5, 2, None, True), (6, 2, [None, 3], True), (7, 2, [4], False), (8, 1, [], False)]
    schema = "vec_id bigint, label int, vector array<int>, anchor boolean"
    frame = spark.createDataFrame(rows, schema).withColumn("rank", F.lit("mine"))
    got = {tuple(r) for r in hard_negatives.mine_hard_negatives(frame).collect()}
    # 20 is the positive's score; 12 and 16 lie between half and 95 % of it, 36 does not.
    assert got == {(0, 1, 1, 7, 20, 16), (0, 1, 2, 2, 20, 12)}
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], schema)).collect() == []


# Repeated lines ------------------------------------------------------------------

def _plain_lines(docs: dict[int, str | None], min_chars: int = 10):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    split = {d: (text or "").split("\n") for d, text in docs.items()}
    first: dict[str, int] = {}
    for d in sorted(split):
        for line in split[d]:
            first.setdefault(key(line), d)
    return {d: (len(ls), "\n".join(x for x in ls if len(key(x)) < min_chars or first[key(x)] == d)) for d, ls in split.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_line_report_agrees_with_sql(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/documents.parquet')")
    found = con.execute(lines.LINE_DEDUP_SQL)
    got = jobs.line_dedup_report(spark, data_dir)
    assert got.columns == [c[0] for c in found.description]
    assert sorted(tuple(r) for r in got.collect()) == sorted(found.fetchall())


@pytest.mark.parametrize("frequent", [2, 2048])
def test_repeated_lines_equal_a_plain_version(spark, monkeypatch, frequent):
    """With a high share for frequent lines, most go through the sorted hashes."""
    monkeypatch.setattr(lines, "_FREQUENT", frequent)
    made = random.Random(5)
    stock = ["Read our terms of use", "  read OUR terms of use\t", "ÉCOLE SECONDAIRE", "école secondaire", "short", "", "One more line here "]
    docs = {i: "\n".join(made.choice(stock) if made.random() < 0.5 else f"line number {made.randint(0, 60)}" for _ in range(made.randint(1, 30))) for i in range(120)}
    docs |= {500: None, 501: "", 502: "\n", 503: "Read our terms of use\n" * 5000, 504: " read our terms of use", 505: "read our terms of use"}
    frame = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string").repartition(6)
    want = _plain_lines(docs)
    got = lines.drop_repeated_lines(frame).collect()
    assert {r.doc_id: (r.n_lines, r.clean_text) for r in got} == want and len(got) == len(docs)
    for r in got:
        assert r.n_dropped == r.n_lines - len(r.clean_text.split("\n")) or (r.clean_text == "" and r.n_dropped in (r.n_lines, r.n_lines - 1))


def test_repeated_lines_of_odd_rows(spark):
    rows = [(1, "the same long line\nmine alone, first"), (1, "the same long line\nmine alone, first"), (2, "the same long line"),
            (None, "the same long line\nwithout a number"), (3, "two texts, one id"), (3, "two texts, one id\nand a second line")]
    frame = spark.createDataFrame(rows, "doc_id int, text string").withColumn("runs", F.lit(1)).withColumn("n_lines", F.lit(1))
    got = lines.drop_repeated_lines(frame).collect()
    kept = sorted((r.doc_id or 0, r.clean_text) for r in got)
    assert kept[0] == (0, "without a number") and kept[1:4] == 2 * [(1, rows[0][1])] + [(2, "")]
    # Of the texts under one id, one keeps the shared line.
    assert sorted(t for d, t in kept[4:]) in (["and a second line", "two texts, one id"], ["", "two texts, one id\nand a second line"])
    assert lines.drop_repeated_lines(spark.createDataFrame([], "doc_id int, text string")).collect() == []
