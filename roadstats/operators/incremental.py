"""Tables fed by repeated export deliveries.

Exports are re-sent: a batch may repeat rows already loaded, and a whole
batch may be delivered twice.  Two table kinds handle that:

* :class:`AppendOnlyTable` keeps one row per distinct row ever delivered.
  Each batch writes only its *new* rows (batch rows, deduplicated, minus
  the rows already held, NULL equal to NULL) into its own folder.
* :class:`UpsertTable` keeps one current row per key; a later batch's row
  replaces the stored one.  Each merge rewrites the parts of the table that
  hold its keys.

Both keep a ledger of applied batches next to the data.  A batch folder only
counts once its ledger entry is written, so a job stopped half-way re-runs the
unfinished batch (its folder is overwritten) and skips the finished ones;
applying a batch again adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.session import materialize, temporary_tables
from roadstats.sources.tables import clean

_LEDGER_SCHEMA = "batch string, version bigint, rows bigint"


class _Ledger:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = f"{path.rstrip('/')}/_ledger"

    def entries(self) -> list[tuple[str, int]]:
        """(batch id, version) of applied batches, oldest first; the ledger
        holds one small row per batch."""
        try:
            rows = self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.path).collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        return sorted(((r.batch, r.version) for r in rows), key=lambda e: e[1])

    def record(self, batch: str, version: int, rows: int) -> None:
        entry = self.spark.createDataFrame([(batch, version, rows)], _LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.path)


_ROW_HASH = "_row_hash"
_BUCKET = "_bucket"
_FILES_OF_A_BUCKET = 16


def _with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn(_ROW_HASH, F.xxhash64(*[F.col(c) for c in df.columns]))


class AppendOnlyTable:
    """A clean table that only ever gains rows it does not hold yet.

    Each stored row carries a 64-bit hash of the whole row.  A new batch is
    compared with the table by hash first -- a scan and shuffle of one
    8-byte column instead of every stored row in full -- and only batch rows
    whose hash is already held (repeats, and the rare collision) are
    compared column by column with the stored rows of the same hash.  The
    hashes found are written first, so Spark knows how few they are and leaves
    all other rows, new and stored, where they are.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.ledger = _Ledger(spark, path)

    def _folder(self, version: int) -> str:
        return f"{self.path}/part_{version:06d}"

    def applied(self) -> list[str]:
        return [b for b, _ in self.ledger.entries()]

    def _stored(self, entries: list[tuple[str, int]]) -> DataFrame:
        return self.spark.read.parquet(*[self._folder(v) for _, v in entries])

    def table(self) -> DataFrame | None:
        """The committed rows, or None before the first batch."""
        entries = self.ledger.entries()
        if not entries:
            return None
        return self._stored(entries).drop(_ROW_HASH)

    @staticmethod
    def _not_held(rows: DataFrame, stored: DataFrame) -> DataFrame:
        """Those of the distinct ``rows`` that ``stored`` lacks."""
        held = materialize(rows.select(_ROW_HASH).join(stored.select(_ROW_HASH), _ROW_HASH, "left_semi").distinct(), "held_hashes")
        columns = [c for c in rows.columns if c != _ROW_HASH]
        same_hash, stored_same = (df.join(held, _ROW_HASH, "left_semi").select(*columns) for df in (rows, stored))
        return rows.join(held, _ROW_HASH, "left_anti").unionByName(_with_row_hash(same_hash.subtract(stored_same)))

    def apply(self, batch: DataFrame, batch_id: str) -> int:
        """Add the batch's rows not yet held; returns how many were added
        (0 when the batch was applied before)."""
        entries = self.ledger.entries()
        if batch_id in {b for b, _ in entries}:
            return 0
        version = (entries[-1][1] + 1) if entries else 0
        with temporary_tables(self.spark):
            fresh = _with_row_hash(clean(batch))
            if entries:
                fresh = self._not_held(materialize(fresh, "batch_rows"), self._stored(entries))
            fresh.write.mode("overwrite").parquet(self._folder(version))
        added = self.spark.read.parquet(self._folder(version)).count()
        self.ledger.record(batch_id, version, added)
        return added


def latest_per_key(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: the greatest row when compared column by column in
    table order (NULL lowest, text by code point).  A ``max`` over a struct
    of the non-key columns, so a key with many rows is reduced in pieces."""
    keys = list(keys)
    rest = [c for c in batch.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in rest])).alias("_best")
    return batch.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in rest]).select(*batch.columns)


class UpsertTable:
    """A table with one current row per key, later batches replacing earlier
    versions of a key.  Keys never match across NULL.

    Keys are spread over ``buckets`` by hash.  A merge rewrites only the buckets
    that its batch touches, each into a folder of its own version; the table is
    the newest version of every bucket.  Rows that stay are copied without a
    shuffle, which adds a file or so to a bucket; when buckets have many files,
    the merge deals their rows anew.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self.ledger = _Ledger(spark, path)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version_{version:06d}"

    def applied(self) -> list[str]:
        return [b for b, _ in self.ledger.entries()]

    def _newest(self) -> dict[int, int]:
        """The newest version of each bucket, from the short lists that merges leave."""
        lists = [f"{self._folder(version)}/touched" for _, version in self.ledger.entries()]
        if not lists:
            return {}
        return dict(self.spark.read.schema(f"{_BUCKET} int, version bigint").parquet(*lists)
                    .groupBy(_BUCKET).agg(F.max("version")).collect())

    def _read(self, newest: dict[int, int]) -> DataFrame:
        return self.spark.read.parquet(*[
            f"{self._folder(version)}/rows/{_BUCKET}={bucket}" for bucket, version in sorted(newest.items())])

    def table(self) -> DataFrame | None:
        """The current rows, or None before the first batch."""
        entries, newest = self.ledger.entries(), self._newest()
        if entries and not newest:  # all batches were empty
            return self.spark.read.parquet(f"{self._folder(entries[-1][1])}/winners").drop(_BUCKET)
        return self._read(newest) if newest else None

    def _kept(self, stored: DataFrame, winners: DataFrame) -> DataFrame:
        """The stored rows that no winner replaces."""
        keys = stored.select(*self.keys).join(winners.select(*self.keys), self.keys, "left_semi").distinct()
        # Written first, so Spark knows how few keys are replaced and leaves all other rows where they are.
        return stored.join(materialize(keys, "replaced_keys"), self.keys, "left_anti")

    def merge(self, batch: DataFrame, batch_id: str) -> int:
        """Merge one batch; returns the number of keys it wrote (0 when the
        batch was merged before)."""
        entries = self.ledger.entries()
        if batch_id in {b for b, _ in entries}:
            return 0
        version = (entries[-1][1] + 1) if entries else 0
        folder, newest = self._folder(version), self._newest()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        latest_per_key(batch, self.keys).withColumn(_BUCKET, bucket).write.mode("overwrite").parquet(f"{folder}/winners")
        winners = self.spark.read.parquet(f"{folder}/winners")
        touched = [r[_BUCKET] for r in winners.select(_BUCKET).distinct().collect()]
        self.spark.createDataFrame([(b, version) for b in touched], f"{_BUCKET} int, version bigint").coalesce(
            1).write.mode("overwrite").parquet(f"{folder}/touched")
        merged, held = winners.hint("rebalance", _BUCKET), {b: newest[b] for b in touched if b in newest}
        with temporary_tables(self.spark):
            if held:
                stored = self._read(held)
                kept = self._kept(stored, winners).select(*batch.columns).withColumn(_BUCKET, bucket)
                if len(stored.inputFiles()) > _FILES_OF_A_BUCKET * len(held):
                    merged = kept.unionByName(winners).hint("rebalance", _BUCKET)
                else:
                    merged = kept.unionByName(merged)
            # Rebalancing splits buckets that are too large for one task.
            merged.write.mode("overwrite").partitionBy(_BUCKET).parquet(f"{folder}/rows")
        keys_written = winners.count()
        self.ledger.record(batch_id, version, keys_written)
        return keys_written
