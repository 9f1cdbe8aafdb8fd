"""Near duplicates by a multi-index Hamming join of MinHash signatures.

A text's signature holds the low bits of the smallest hash of its shingles under
many hash functions; two texts differ in about as large a part of it as their
shingle sets do.  The signature is split into chunks.  By the pigeonhole
principle two signatures that differ in few values agree in some chunk but for
at most one value, so keys that leave out each value of each chunk in turn bring
every such pair together.

Large groups of near copies never turn into all their pairs.  A spanning forest
of the closest signatures in each bucket connects what all pairs would connect.
Links within blocks of the buckets of equal chunks are confirmed first and join
most near copies.  The full set of keys then shows which components lie close to one
another, and their texts are compared block by block on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from roadstats.llm.words import SPACED, grams, mix, words_of
from roadstats.operators.graph import connected_components
from roadstats.session import materialize, temporary_tables


@dataclass(frozen=True)
class Scheme:
    """``chunks`` of ``width`` 16-bit values form a signature.  Pairs that differ
    in fewer than ``2 * chunks`` values always meet.  Pairs that differ in more
    than ``max_distance`` are not looked at: at the least similarity, fewer than
    one pair in a million does."""

    chunks: int = 12
    width: int = 6
    max_distance: int = 32
    block: int = 512

    @property
    def values(self) -> int:
        return self.chunks * self.width


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The distinct ``n``-word shingles of each text as sorted hashes.

    A text with fewer words is one shingle as a whole, a text without words none.
    """
    words = words_of(texts, SPACED)
    hashes, whole = grams(words, n)
    for a, b in zip(words.first.tolist(), words.first[1:].tolist(), strict=False):
        if b - a >= n:
            yield np.unique(hashes[a:b - n + 1])
        elif b > a:
            yield mix(np.array([hash_all(words.hashes[a:b])], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def hash_all(hashes: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little")


def _factors(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest product with each factor."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):  # bounds memory for very long texts
        np.minimum(least, (shingles[None, at:at + 4096] * factors[:, None] >> np.uint64(16)).min(1), out=least)
    return (least & np.uint64(0xFFFF)).astype(np.uint16)


def _keys(signatures: np.ndarray, scheme: Scheme, errors: int) -> np.ndarray:
    """Keys of each signature: a hash for each chunk, or for each chunk without one of its values."""
    values = signatures.reshape(len(signatures), scheme.chunks, scheme.width).astype(np.uint64)
    salt = _factors(scheme.values).reshape(scheme.chunks, scheme.width)
    parts = mix((values + np.uint64(1)) * salt)
    total = parts.sum(2)
    if not errors:
        return mix(total)
    return mix(total[:, :, None] - parts + salt).reshape(len(signatures), -1)


def _members(sets: DataFrame, scheme: Scheme, errors: int) -> DataFrame:
    """``key, set_id`` and the columns after ``signature`` for each key of each set."""
    carried = ["set_id", *sets.drop("set_id", "signature").columns]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 5000):
                batch = whole.slice(at, 5000)
                signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
                keys = _keys(signatures.reshape(-1, scheme.values), scheme, errors).view(np.int64)
                row = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
                yield pa.RecordBatch.from_pydict({"key": keys.ravel()} | {
                    c: batch[c].take(row) for c in carried})

    kinds = ", ".join(f"{c} {sets.schema[c].dataType.simpleString()}" for c in carried)
    return sets.mapInArrow(expand, f"key long, {kinds}")


def _forest(weight: np.ndarray, near: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs marked ``near`` that a minimum spanning forest of the labels keeps."""
    x, y = np.nonzero(near)
    parent = {label: label for label in labels.tolist()}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    kept = []
    order = np.argsort(weight[x, y], kind="stable")
    for i, a, b in zip(order.tolist(), labels[x[order]].tolist(), labels[y[order]].tolist(), strict=True):
        a, b = root(a), root(b)
        if a != b:
            parent[a] = b
            kept.append(i)
    return x[kept], y[kept]


def _apart(labels: np.ndarray, side: np.ndarray, cross: bool) -> np.ndarray:
    """Pairs of a block with different labels; between two blocks only pairs across."""
    apart = np.triu(labels[:, None] != labels[None, :], 1)
    return apart & (side[:, None] != side[None, :]) if cross else apart


def _dealt(members: DataFrame, group: str, size: int) -> DataFrame:
    """``members`` with a block ``p`` = ``q`` of about ``size`` for each; a set lands beside others in every group."""
    blocks = members.groupBy(group).agg(F.ceil(F.count("*") / size).alias("blocks"))
    side = F.pmod(F.xxhash64("set_id", group), F.col("blocks")).cast("int")
    return members.join(blocks, group).withColumns({"side": side, "p": side, "q": side}).drop("blocks")


def _in_blocks(members: DataFrame, group: str, size: int) -> DataFrame:
    """``members`` of large groups copied so that every two with different labels meet in a pair of blocks (``p``, ``q``).

    The commonest label of a large group has blocks of its own.  They meet the
    other blocks but not one another, so a few outsiders in a huge group of near
    copies cost a few copies of each member, however large the group is.  Groups
    with a single label are left out.
    """
    sizes = members.groupBy(group, "label").agg(F.count("*").alias("n")).groupBy(group).agg(
        F.sum("n").alias("total"), F.max(F.struct("n", F.col("label").alias("of"))).alias("top"))
    split = F.col("total") > size
    blocks = sizes.where("total > top.n").select(
        group, F.when(split, F.col("top.of")).alias("main"),
        F.when(split, F.ceil((F.col("total") - F.col("top.n")) / size)).otherwise(1).cast("int").alias("others"),
        F.when(split, F.ceil(F.col("top.n") / size)).otherwise(0).cast("int").alias("mains"))
    of_main, chance = F.col("label").eqNullSafe(F.col("main")), F.xxhash64("set_id")
    side = F.when(of_main, F.col("others") + F.pmod(chance, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(chance, F.col("others")))
    last = F.col("others") + F.when(of_main, 0).otherwise(F.col("mains")) - 1
    return (members.join(blocks, group).withColumn("side", side.cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .withColumns({"p": F.least("side", "other"), "q": F.greatest("side", "other")})
            .drop("main", "others", "mains", "other"))


def _candidates(sets: DataFrame, scheme: Scheme, errors: int) -> DataFrame:
    """Pairs ``a, b`` of sets with different labels: a spanning forest of those that share a key and are close.

    With ``errors`` the forest spans every bucket.  Without, it spans each block of
    a large bucket: a set has other neighbours in each of its buckets, which joins
    large groups at a cost that grows with their size alone.
    """
    members = _members(sets.select("set_id", "signature", "label"), scheme, errors)
    mixed = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    buckets = materialize(members.join(mixed.select("key"), "key").select("key", "set_id", "label"), "signature_buckets")
    blocks = (_in_blocks if errors else _dealt)(buckets, "key", scheme.block)
    rows = (blocks.join(sets.select("set_id", "signature"), "set_id")
            .groupBy("key", "p", "q").agg(F.collect_list(F.struct("set_id", "label", "signature", "side")).alias("members")))

    def links(members: list[dict], cross: bool) -> list[dict]:
        sigs = np.frombuffer(b"".join(m["signature"] for m in members), np.uint16).reshape(-1, scheme.values)
        ids, labels, side = (np.array([m[c] for m in members]) for c in ("set_id", "label", "side"))
        far = np.zeros((len(ids), len(ids)), np.int16)
        for v in range(scheme.values):
            far += sigs[:, v, None] != sigs[None, :, v]
        x, y = _forest(far, (far <= scheme.max_distance) & _apart(labels, side, cross), labels)
        return [{"a": a, "b": b} for a, b in zip(ids[x].tolist(), ids[y].tolist(), strict=True)]

    def of_blocks(members: pa.Array, cross: pa.Array) -> pa.Array:
        return pa.array([links(m.as_py(), c.as_py()) for m, c in zip(members, cross, strict=True)],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    pairs = arrow_udf(of_blocks, "array<struct<a:bigint,b:bigint>>")
    return (rows.where(F.size("members") > 1)
            .select(F.inline(pairs("members", F.col("p") != F.col("q"))))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def common_shingles(sets: list[np.ndarray], columns: int = 8192) -> np.ndarray:
    """The size of the intersection of every two sets."""
    shingle, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, at, n = np.unique(shingle, return_inverse=True, return_counts=True)
    shared = n[at] > 1
    at, row = (np.cumsum(n > 1) - 1)[at[shared]], row[shared]
    order = np.argsort(at, kind="stable")
    at, row = at[order], row[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(at[-1]) + 1 if len(at) else 0, columns):
        a, b = np.searchsorted(at, (low, low + columns))
        held = np.zeros((len(sets), columns), np.float32)
        held[row[a:b], at[a:b] - low] = 1
        common += held @ held.T
    return common.astype(np.int64)


def _compared(families: DataFrame, scheme: Scheme, percent: int) -> DataFrame:
    """Confirmed links between the different labels of each family, a spanning forest for every two blocks.

    ``families`` has ``family, set_id, label, shingles``.
    """
    def links(block: pa.Table) -> pa.Table:
        labels, side = block["label"].to_numpy(), block["side"].to_numpy()
        ids, x, y = block["set_id"].to_numpy(), np.zeros(0, int), np.zeros(0, int)
        if (labels != labels[0]).any():
            sets = [np.frombuffer(s.as_py(), np.uint64) for s in block["shingles"]]
            common, size = common_shingles(sets), np.array([len(s) for s in sets])
            union = size[:, None] + size[None, :] - common
            cross = block["p"][0] != block["q"][0]
            x, y = _forest(-common / union, (100 * common >= percent * union) & _apart(labels, side, cross), labels)
        return pa.table({"a": ids[x], "b": ids[y]})

    return (_in_blocks(families, "family", scheme.block).groupBy("family", "p", "q")
            .applyInArrow(links, "a long, b long").distinct())


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left, right, strict=True):
            a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
            union = len(np.union1d(a, b))
            out.append(100 * (len(a) + len(b) - union) >= percent * union)
        return pa.array(out, pa.bool_())

    test = arrow_udf(similar, "boolean")
    return (pairs.join(shingles.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(shingles.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(test("x", "y")).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text",
                    scheme: Scheme = Scheme()) -> DataFrame:
    """``key, n_shingles, component_id`` for every row of ``docs``.

    Two texts are linked if their sets of ``shingle``-word runs (A-Z in lower
    case) have an intersection of at least ``percent`` hundredths of their
    union.  ``component_id`` is the smallest key that links lead to.

    A NULL or blank text has no shingles and is linked with nothing, so its
    component is its own key.  Equal texts are always linked, so repeated rows
    share a component.  A NULL key is no name for a component, but links still
    lead through its text.
    """
    with temporary_tables(docs.sparkSession):
        placed = _placed(docs, shingle, percent, key, text, scheme)
    smallest = placed.where("group is not null").groupBy("group").agg(F.min(key).alias("component_id"))
    return placed.join(smallest, "group", "left").select(
        key, "n_shingles", F.coalesce("component_id", key).alias("component_id"))


def _placed(docs: DataFrame, shingle: int, percent: int, key: str, text: str, scheme: Scheme) -> DataFrame:
    """``key, n_shingles, group`` as a written table; linked documents share a group."""
    factors = _factors(scheme.values)
    kind = docs.schema[key].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                sets = list(shingle_sets(batch.column(1), shingle))
                yield pa.RecordBatch.from_pydict({
                    key: batch.column(0), "text_id": batch.column(2), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_id": pa.array([hash_all(s) - (1 << 63) if len(s) else None for s in sets], pa.int64()),
                    "signature": pa.array([signature(s, factors).tobytes() if len(s) else None for s in sets], pa.binary())})

    source = docs.select(key, text, F.xxhash64(text).alias("text_id"))
    rows = materialize(source.mapInArrow(
        sketch, f"`{key}` {kind}, text_id long, n_shingles long, set_id long, signature binary"), "signatures")
    sets = materialize(rows.where("set_id is not null").groupBy("set_id").agg(
        F.first("signature").alias("signature"), F.min("text_id").alias("text_id")), "shingle_sets")

    def full_sets(wanted: DataFrame) -> DataFrame:
        """The shingles of the wanted sets, from one text of each."""
        texts = sets.join(wanted.select("set_id").distinct(), "set_id").select("text_id").distinct()

        def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for at in range(0, whole.num_rows, 1000):
                    found = list(shingle_sets(whole.column(0).slice(at, 1000), shingle))
                    yield pa.RecordBatch.from_pydict({
                        "set_id": pa.array([hash_all(s) - (1 << 63) if len(s) else None for s in found], pa.int64()),
                        "shingles": pa.array([s.tobytes() for s in found], pa.binary())})

        found = source.join(texts, "text_id", "left_semi").select(text).mapInArrow(full, "set_id long, shingles binary")
        return materialize(found.dropDuplicates(["set_id"]), "full_sets")

    def joined(labelled: DataFrame, pairs: DataFrame, name: str) -> DataFrame:
        """``labelled`` with ``name``, one value for all labels that the pairs join."""
        of = labelled.select("set_id", "label")
        links = of.toDF("a", "x").join(pairs, "a").join(of.toDF("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        found = connected_components(of.select(F.col("label").alias("node")).distinct(), links)
        return labelled.join(found.toDF("label", "_joined"), "label").withColumn(name, F.col("_joined")).drop("_joined")

    # Copies of a text share their set, so links within buckets join all but the outliers of a group.
    labelled = sets.withColumn("label", F.col("set_id"))
    pairs = materialize(_candidates(labelled, scheme, 0), "near_pairs")
    shingles = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")))
    labelled = materialize(joined(labelled, _confirmed(pairs, shingles, percent), "label"), "labelled_sets")

    pairs = materialize(_candidates(labelled, scheme, 1), "near_pairs")
    families = materialize(joined(labelled, pairs, "family").select("family", "set_id", "label"), "families")
    open_ones = families.groupBy("family").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high")
    families = materialize(families.join(open_ones.select("family"), "family"), "open_families")
    links = materialize(_compared(families.join(full_sets(families), "set_id"), scheme, percent), "near_links")
    group = joined(labelled, links, "group").select("set_id", "group")

    return materialize(rows.select(key, "n_shingles", "set_id").join(group, "set_id", "left"), "placed_documents", keep=True)
