"""Packing of tokenised documents into training sequences of one length.

Documents longer than a sequence are cut into full sequences and a rest.  What
is packed is the histogram of piece lengths, not the pieces: lengths are placed
longest first, each into the shortest packs so far (shortest-pack-first), and
only counts of packing patterns change.  A histogram has no more rows than a
sequence has tokens, so this is a small local step for any corpus.  Each piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.llm.tokens import encoder
from roadstats.session import materialize

#: Texts are encoded in groups of about this many rows to bound memory.
_GROUP = 1000


@dataclass(frozen=True)
class Slot:
    """Pieces of ``length`` with rank ``low`` to ``high`` - 1 go to ``offset`` of the
    sequences from ``sequence`` on."""

    length: int
    low: int
    high: int
    sequence: int
    offset: int


def pack_histogram(counts: Iterable[tuple[int, int]], size: int) -> list[Slot]:
    """Places for all pieces of a histogram of (length, count), by shortest-pack-first."""
    # Packs with the same pattern are counted together, by the room that is left.
    open_packs: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    room: list[int] = []

    def put(space: int, pattern: tuple[int, ...], count: int) -> None:
        if count:
            if not open_packs[space]:
                heapq.heappush(room, -space)
            open_packs[space].append((pattern, count))

    for length, left in sorted(counts, reverse=True):
        while left:
            if room and -room[0] >= length:
                space = -room[0]
                pattern, count = open_packs[space].pop()
                if not open_packs[space]:
                    heapq.heappop(room)
                used = min(left, count)
                put(space, pattern, count - used)
                put(space - length, (*pattern, length), used)
                left -= used
            else:
                each = size // length
                put(size % length, (length,) * each, left // each)
                rest = left % each
                put(size - rest * length, (length,) * rest, int(rest > 0))
                left = 0

    slots, ranks, sequence = [], defaultdict(int), 0
    for packs in open_packs.values():
        for pattern, count in packs:
            offset = 0
            for length in pattern:
                slots.append(Slot(length, ranks[length], ranks[length] + count, sequence, offset))
                ranks[length] += count
                offset += length
            sequence += count
    return slots


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int, key: str, text: str,
                 with_ids: bool) -> DataFrame:
    """Each document's ids and ``end_id``, cut into pieces of ``size`` and a rest."""
    kind = docs.schema[key].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, _GROUP):
                batch = whole.slice(at, _GROUP)
                ids, first = coder.encode(batch.column(1))
                ids = np.insert(ids, first[1:], end_id).astype("<u4", copy=False)
                first = first + np.arange(len(first))
                total = np.diff(first)
                n = -(-total // size)
                doc = np.repeat(np.arange(len(total)), n)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * size
                length = np.minimum(size, total[doc] - start)
                begin = first[doc] + start
                data = memoryview(ids.tobytes())
                crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
                columns = {key: batch.column(0).take(pa.array(doc)), "start": start, "length": length,
                           "ids_crc32": np.array(crc, np.int64), "doc_tokens": total[doc]}
                if with_ids:  # the pieces of a group follow one another without gaps
                    columns["ids"] = pa.ListArray.from_arrays(
                        pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = f"`{key}` {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(key, text).mapInArrow(pieces, schema + ", ids array<int>" * with_ids)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0, key: str = "doc_id",
                   text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document, with its place in a sequence of at most ``size`` ids.

    Columns: ``key``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``ids`` if wanted, ``sequence_id`` and ``offset``.  Other
    columns of ``docs`` are not carried.  ``tokenizer`` is the path of a
    tokenizer file, the same on every machine.

    A NULL or empty text is one piece that holds only ``end_id``.  Repeated
    rows are packed as often as they come.  An empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, tokenizer, size, end_id, key, text, with_ids), "token_pieces")
    # Ranks are counted in groups, so that a common length is spread over many tasks.
    groups = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    group = F.pmod(F.xxhash64(key, "start", "ids_crc32"), F.lit(groups))
    counts = materialize(pieces.groupBy("length", group.alias("_group")).count(), "length_counts")
    histogram = [(r["length"], r["n"]) for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()]
    slots = pack_histogram(histogram, size)

    by_group = Window.partitionBy("length").orderBy("_group")
    before = counts.select("length", "_group", (F.sum("count").over(by_group) - F.col("count")).alias("_before"))
    in_group = Window.partitionBy("length", "_group").orderBy("start", "ids_crc32")
    ranked = (pieces.withColumn("_group", group).withColumn("_row", F.row_number().over(in_group))
              .join(before, ["length", "_group"]).withColumn("_rank", F.col("_before") + F.col("_row") - 1))
    # No more slots than a few for each length: small whatever the corpus.
    places = F.broadcast(docs.sparkSession.createDataFrame(
        [(s.length, s.low, s.high, s.sequence, s.offset) for s in slots],
        "length long, _low long, _high long, _sequence long, offset long"))
    found = ranked.join(places, "length").where((F.col("_rank") >= F.col("_low")) & (F.col("_rank") < F.col("_high")))
    return found.select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_low")).alias("sequence_id"), "offset")
