"""Removal of benchmark text from training data, by winnowing.

Of every run of word grams that fills a window, both sides keep the smallest
hash.  Equal windows keep equal hashes, so a shared span of a full window always
meets in the join.  A kept hash carries the words around it; comparing these
extends the hit and tells exactly which words lie in a shared window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.words import ALPHANUMERIC, Words, grams, words_of
from roadstats.session import materialize

#: Slots of the table that tells which hashes a benchmark may hold; a false hit
#: costs a row in the join, a benchmark that fills the table costs only speed.
_SIEVE = 1 << 22
_SEEDS = "array<struct<hash:bigint,at:int,size:int,near:array<bigint>>>"
_SEED_TYPE = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32()), ("size", pa.int32()),
                                 ("near", pa.list_(pa.int64()))]))


def winnowed(hashes: np.ndarray, whole: np.ndarray, window: int) -> np.ndarray:
    """Positions of grams that are smallest in some window of consecutive grams of one text."""
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    least = hashes[:n].copy()
    for k in range(1, window):
        np.minimum(least, hashes[k:n + k], out=least)
    full = whole[window - 1:]  # the last gram of a window lies in its text, so all do
    kept = np.zeros(len(hashes), bool)
    for k in range(window):
        kept[k:n + k] |= full & (least == hashes[k:n + k])
    return np.flatnonzero(kept)


def _near(words: Words, at: np.ndarray, window: int, gram: int, outside: int) -> np.ndarray:
    """For each position, the words that a window around its gram may hold; ``outside`` beyond the text."""
    reach = window - gram
    owner = np.searchsorted(words.first, at, "right") - 1
    spots = at[:, None] + np.arange(-reach, window)[None, :]
    inside = (spots >= words.first[owner][:, None]) & (spots < words.first[owner + 1][:, None])
    return np.where(inside, words.hashes.view(np.int64)[np.clip(spots, 0, len(words.hashes) - 1)], outside)


def _seeds(words: Words, window: int, gram: int, short: list[int], sieve: np.ndarray | None,
           outside: int) -> list[list[dict]]:
    """What each text contributes to the join: winnowed grams, and every gram of a short item's length."""
    out: list[list[dict]] = [[] for _ in range(len(words.first) - 1)]
    hashes, whole = grams(words, gram)
    kept = [(gram, winnowed(hashes, whole, window - gram + 1), hashes)]
    for size in short:
        hashes, whole = grams(words, size)
        kept.append((size, np.flatnonzero(whole), hashes ^ np.uint64(size)))
    for i, (size, at, hashes) in enumerate(kept):
        if sieve is not None:
            at = at[sieve[hashes[at] % np.uint64(_SIEVE)]]
        near = _near(words, at, window, gram, outside).tolist() if i == 0 else [None] * len(at)
        owner = np.searchsorted(words.first, at, "right") - 1
        for o, p, h, c in zip(owner.tolist(), (at - words.first[owner]).tolist(), hashes[at].view(np.int64).tolist(),
                              near, strict=True):
            out[o].append({"hash": h, "at": p, "size": 0 if i == 0 else size, "near": c})
    return out


def _benchmark_seeds(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """``hash, near, size, items``: each distinct seed with the items that hold it."""
    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = words_of(batch.column(1).slice(i, 1), ALPHANUMERIC)
                n = len(words.hashes)
                found = _seeds(words, window, gram, [n] if 0 < n < window else [], None, 1)[0]
                if n < window:
                    found = [s for s in found if s["size"]]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), pa.array([found], _SEED_TYPE)],
                                                 names=["item", "seeds"])

    found = benchmark.select(F.col("item").cast("string").alias("item"), "text").mapInArrow(
        items, f"item string, seeds {_SEEDS}")
    return found.select("item", F.inline("seeds")).groupBy("hash", "size", "near").agg(F.collect_set("item").alias("items"))


def _run(mine: Column, theirs: Column, places: list[int]) -> Column:
    """How many words agree from the first place on, without a gap."""
    run = F.lit(0)
    for p in reversed(places):
        run = F.when(mine[p] == theirs[p], run + 1).otherwise(F.lit(0))
    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 7, text: str = "text",
                       keep: list[str] | None = None, item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` with the words that also stand in a benchmark.

    A word is hit if it lies in ``window`` consecutive words that an item has
    too; an item of fewer words counts as one window.  Words are runs of
    letters and digits, A-Z in lower case.  Added columns: ``n_words``,
    ``n_hit`` and ``items`` (sorted ids, as strings, of the items found).
    ``keep`` names the columns of ``docs`` to carry, all by default; columns
    with the names of results are replaced.

    A NULL or empty text has no words and is never hit, a NULL or empty item
    hits nothing.  Every row is judged by itself, repeated rows alike.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "n_hit", "items")]
    held = materialize(_benchmark_seeds(
        benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")), window, gram), "benchmark_seeds")
    # At most _SIEVE numbers and fewer than `window` lengths come to the driver, however large the benchmark.
    slots = held.select(F.expr(f"pmod(hash, {_SIEVE})").cast("int").alias("slot")).distinct().toPandas()["slot"].to_numpy()
    sieve = np.zeros(_SIEVE, bool)
    sieve[slots] = True
    packed = docs.sparkSession.sparkContext.broadcast(np.packbits(sieve))
    short = sorted(r["size"] for r in held.where("size > 0").select("size").distinct().collect())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed.value).astype(bool)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                words = words_of(batch.column(len(keep)), ALPHANUMERIC)
                found = _seeds(words, window, gram, short, known, 0)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(words.counts()), pa.array(found, _SEED_TYPE)],
                    names=[*keep, "n_words", "_seeds"])

    source = docs.select(*(F.col(f"`{c}`") for c in keep), F.col(text).alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    scanned = materialize(source.mapInArrow(scan, f"{kept}, n_words long, _seeds {_SEEDS}")
                          .withColumn("_row", F.monotonically_increasing_id()), "document_seeds")

    seeds = scanned.where(F.size("_seeds") > 0).select("_row", F.inline("_seeds"))
    theirs = held.select("hash", "size", F.col("near").alias("item_near"), "items")
    reach = window - gram
    left = _run(F.col("near"), F.col("item_near"), list(range(reach - 1, -1, -1)))
    right = _run(F.col("near"), F.col("item_near"), list(range(reach, reach + window)))
    met = seeds.join(theirs, ["hash", "size"]).select(
        "_row", "items", "size", F.when(F.col("size") > 0, F.col("at")).otherwise(F.col("at") - left).alias("start"),
        F.when(F.col("size") > 0, F.col("at") + F.col("size")).otherwise(F.col("at") + right).alias("end"))
    met = met.where((F.col("size") > 0) | ((F.col("end") - F.col("start") >= window)))
    spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    hits = met.groupBy("_row").agg(
        F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
                    lambda s, x: F.struct((s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["upto"]), F.lit(0))).alias("n"),
                                          F.greatest(s["upto"], x["end"]).alias("upto")),
                    lambda s: s["n"].cast("long")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return (scanned.drop("_seeds").join(hits, "_row", "left").drop("_row")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")),
                          "items": F.coalesce("items", F.array().cast("array<string>"))}))
