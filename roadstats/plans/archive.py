"""An archive of the crash tables by month, so that a job on a period reads only that period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats.functions.times import utc_month
from roadstats.operators.joins import hot_keys
from roadstats.session import materialize
from roadstats.sources.tables import TABLES, clean

#: The column, and folder name, that parts an archived table.
MONTH = "crash_month"
UNKNOWN = "unknown"

MONTHLY_ARCHIVE_SQL = "WITH t AS (SELECT crash_id, strftime(timezone('UTC', min(crash_ts)), '%Y-%m') AS month FROM units GROUP BY crash_id) " + " UNION ALL ".join(
    f"SELECT '{name}' AS tbl, coalesce(month, 'unknown') AS month, count(*) AS clean_rows, count(DISTINCT crash_id) AS crashes "
    f"FROM (SELECT DISTINCT * FROM {name}) c LEFT JOIN t USING (crash_id) GROUP BY ALL" for name in TABLES)


def dated(df: DataFrame, months: DataFrame) -> DataFrame:
    """Clean rows of ``df`` with the month of their crash.

    One shuffle by crash serves both the months and the removal of repeats.  Crashes that
    hold a large share of all rows would fill one task, so theirs are spread by the whole row.
    """
    hot = materialize(hot_keys(df, ["crash_id"]), "hot_crashes")
    few = F.broadcast(months.join(F.broadcast(hot), "crash_id", "left_semi"))
    most = clean(df.join(F.broadcast(hot), "crash_id", "left_anti").join(months.hint("shuffle_hash"), "crash_id", "left"))
    rest = clean(df.join(F.broadcast(hot), "crash_id", "left_semi")).join(few, "crash_id", "left")
    return most.unionByName(rest).select(*df.columns, F.coalesce(MONTH, F.lit(UNKNOWN)).alias(MONTH))


def write_archive(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Store the clean rows of ``tables`` by the UTC month of the crash, and count what each month holds.

    A crash's time is the earliest of its units, so all rows of a crash share one month;
    without a time it is 'unknown'.  Each table goes to ``out_dir/<name>`` with a folder
    for each month, replacing an earlier archive.  Returns ``tbl, month, clean_rows,
    crashes``.
    """
    spark = tables["units"].sparkSession
    month = utc_month("at").alias(MONTH)
    months = materialize(tables["units"].groupBy("crash_id").agg(F.min("crash_ts").alias("at")).where("at IS NOT NULL").select("crash_id", month), "crash_months")

    def one(name: str, df: DataFrame) -> DataFrame:
        # Rebalancing gives a month few files, and a very large one several tasks.
        dated(df, months).hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(f"{out_dir}/{name}")
        stored = read_archive(spark, out_dir, name, df.schema)
        crashes = stored.groupBy(MONTH, "crash_id").agg(F.count("*").alias("n"))
        return crashes.groupBy(F.lit(name).alias("tbl"), F.col(MONTH).alias("month")).agg(F.sum("n").alias("clean_rows"), F.count("*").alias("crashes"))

    return reduce(DataFrame.unionByName, [one(name, df) for name, df in tables.items()])


def read_archive(spark: SparkSession, out_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """An archived table; a filter on `MONTH` keeps Spark from reading other months."""
    return spark.read.schema(T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])).parquet(f"{out_dir}/{table}")
