"""Structured Streaming over export files as they arrive.

An export folder receives new Parquet files of a table over time; rows may
repeat within and across files, however late.  The streams here read those
files, clean them with streaming deduplication (state keeps every distinct
row seen, so a repeat is dropped no matter how late it comes) and keep
running results:

* :func:`start_distinct_rows` -- each distinct row emitted once (append);
* :func:`start_charge_alerts` -- alcohol or speeding charges emitted once;
* :func:`start_running_counts` -- counts per group, rewritten as a small
  table after each micro-batch (complete mode; the result has one row per
  group, so it stays small);
* :func:`crashes_per_day` -- distinct crashes and units per UTC day;
* :func:`fatality_notices` -- killed persons with their vehicle, once the rows of
  both have arrived.

State and progress live in the checkpoint folder, so a stopped stream
restarted on the same checkpoint neither loses nor repeats rows or counts.
For large state use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps state on
local disk with changelog checkpoints instead of on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadstats.functions.predicates import matches, mentions
from roadstats.functions.times import utc_date
from roadstats.sources.tables import SCHEMAS, UNIT_KEY, is_folder, read_table, table_path

# The final result of each stream equals these batch statements over the
# raw tables.
STREAMING_PERSON_DEDUP_SQL = "SELECT DISTINCT * FROM persons"
STREAMING_FATALITY_COUNT_SQL = """
SELECT count(*) AS n FROM (SELECT DISTINCT * FROM persons) p
WHERE prsn_gndr_id = 'MALE' AND prsn_injry_sev_id = 'KILLED'
"""
STREAMING_STATE_COUNTS_SQL = """
SELECT drvr_lic_state_id, count(*) AS n FROM (SELECT DISTINCT * FROM persons) p
GROUP BY drvr_lic_state_id
"""
STREAMING_CRASHES_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', crash_ts) AS DATE) AS day, count(DISTINCT crash_id) AS crashes,
       count(DISTINCT (crash_id, unit_nbr)) AS units
FROM units WHERE crash_ts IS NOT NULL GROUP BY day
"""
STREAMING_CHARGE_ALERTS_SQL = """
SELECT DISTINCT *,
       CASE WHEN lower(charge) LIKE '%alcohol%' AND lower(charge) LIKE '%speed%' THEN 'both'
            WHEN lower(charge) LIKE '%alcohol%' THEN 'alcohol' ELSE 'speed' END AS kind
FROM charges WHERE lower(charge) LIKE '%alcohol%' OR lower(charge) LIKE '%speed%'
"""
STREAMING_FATALITY_NOTICES_SQL = """
SELECT DISTINCT p.crash_id, p.unit_nbr, p.prsn_nbr, p.prsn_death_ts, u.crash_ts, u.veh_make_id, u.veh_body_styl_id
FROM persons p JOIN units u ON u.crash_id = p.crash_id AND u.unit_nbr = p.unit_nbr
WHERE p.prsn_injry_sev_id = 'KILLED'
"""


def table_stream(spark: SparkSession, source_dir: str, table: str,
                 pattern: str | None = None,
                 max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Stream the files of one crash table arriving in ``source_dir``.

    ``pattern`` selects the table's files (default ``<table>*.parquet``);
    the declared schema is used unless another is given, so files are never
    inferred.
    """
    reader = (spark.readStream.schema(schema or SCHEMAS[table])
              .option("pathGlobFilter", pattern or f"{table}*.parquet"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def export_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream one table of an export, whether it is a single file or a folder of part files.

    Columns beyond the declared ones are kept, as in `read_table`, since rows that differ
    only there are different rows."""
    path, schema = table_path(data_dir, table), read_table(spark, data_dir, table).schema
    if is_folder(spark, path):
        return table_stream(spark, path, table, "*.parquet", max_files_per_trigger, schema)
    return table_stream(spark, data_dir, table, f"{table}.parquet", max_files_per_trigger, schema)


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")


def start_distinct_rows(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                        once: bool = True) -> StreamingQuery:
    """Append each distinct row (all columns, NULL equal to NULL) to Parquet
    files in ``sink_dir`` the first time it arrives."""
    writer = (stream.dropDuplicates().writeStream.format("parquet")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    return _trigger(writer, once).start()


def charge_kind(col: str = "charge") -> Column:
    """'alcohol', 'speed', 'both' or NULL for other charge texts."""
    alcohol, speed = mentions(col, "alcohol"), mentions(col, "speed")
    return (F.when(alcohol & speed, "both").when(alcohol, "alcohol")
            .when(speed, "speed"))


def start_charge_alerts(charges: DataFrame, sink_dir: str, checkpoint_dir: str,
                        once: bool = True) -> StreamingQuery:
    """Append each distinct alcohol- or speeding-related charge row once,
    with its ``kind``.  Filtering before deduplication keeps the state to
    matching rows only."""
    alerts = (charges.where(mentions("charge", "alcohol") | mentions("charge", "speed"))
              .dropDuplicates().withColumn("kind", charge_kind()))
    writer = (alerts.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _trigger(writer, once).start()


def fatality_notices(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Each killed person with their vehicle, once, when both have arrived.

    Person and unit rows are two streams; either may come first, however late the other
    is.  So the state keeps the killed persons and the vehicles seen, without a time
    limit, but only the columns of a notice.  Both sides are deduplicated before they
    meet: repeated rows, and corrections of other columns, then make no further notice.
    """
    killed = persons.where(matches(prsn_injry_sev_id="KILLED")).select(*UNIT_KEY, "prsn_nbr", "prsn_death_ts").dropDuplicates()
    vehicles = units.select(*UNIT_KEY, "crash_ts", "veh_make_id", "veh_body_styl_id").dropDuplicates()
    return killed.join(vehicles, list(UNIT_KEY))


def start_notices(notices: DataFrame, sink_dir: str, checkpoint_dir: str, once: bool = True) -> StreamingQuery:
    """Append notices to Parquet files in ``sink_dir``.  The folder's log of finished
    batches and the checkpoint keep a restart from repeating or losing any."""
    writer = (notices.writeStream.format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    return _trigger(writer, once).start()


def start_running_counts(counts: DataFrame, table_dir: str, checkpoint_dir: str,
                         once: bool = True) -> StreamingQuery:
    """Keep ``table_dir`` equal to the current result of a streaming
    aggregation: after each micro-batch the whole (small) result replaces
    the table.  Rewriting a batch's result is idempotent, so a restart that
    replays the last batch writes the same table."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_dir)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, once).start()


def male_fatality_counts(persons: DataFrame) -> DataFrame:
    """Running count of distinct person rows of males killed."""
    killed = persons.where(matches(prsn_gndr_id="MALE", prsn_injry_sev_id="KILLED"))
    return killed.dropDuplicates().groupBy().agg(F.count(F.lit(1)).alias("n"))


def state_counts(persons: DataFrame) -> DataFrame:
    """Running count of distinct person rows per driver licence state."""
    return (persons.dropDuplicates().groupBy("drvr_lic_state_id")
            .agg(F.count(F.lit(1)).alias("n")))


def day_counts(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct crashes per UTC day, distinct units per UTC day) of a units
    stream.  No watermark: a row counts however late it arrives, so the
    deduplication state keeps every (day, crash, unit) seen."""
    dated = (units.where(F.col("crash_ts").isNotNull())
             .select(utc_date("crash_ts").alias("day"), "crash_id", "unit_nbr"))
    crashes = (dated.select("day", "crash_id").dropDuplicates()
               .groupBy("day").agg(F.count(F.lit(1)).alias("crashes")))
    unit_rows = (dated.dropDuplicates()
                 .groupBy("day").agg(F.count(F.lit(1)).alias("units")))
    return crashes, unit_rows


def crashes_per_day(spark: SparkSession, units: DataFrame, out_dir: str,
                    checkpoint_dir: str, once: bool = True) -> list[StreamingQuery]:
    """Start the two running day counts; their tables are
    ``out_dir/crashes`` and ``out_dir/units`` (see :func:`read_day_counts`)."""
    crashes, unit_rows = day_counts(units)
    return [start_running_counts(crashes, f"{out_dir}/crashes", f"{checkpoint_dir}/crashes", once),
            start_running_counts(unit_rows, f"{out_dir}/units", f"{checkpoint_dir}/units", once)]


def read_day_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``day, crashes, units`` from the two running tables."""
    crashes = spark.read.parquet(f"{out_dir}/crashes")
    units = spark.read.parquet(f"{out_dir}/units")
    return crashes.join(units, "day").select("day", "crashes", "units")


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to process every file and stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
