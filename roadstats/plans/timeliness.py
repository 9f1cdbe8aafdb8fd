"""How soon crashes reach the export, and what recent months still lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.times import utc_date, utc_month
from roadstats.session import materialize

LATE_DAYS = 30

_TIMES_SQL = """
t AS (SELECT crash_id, min(crash_ts) AS crashed FROM units GROUP BY crash_id HAVING min(crash_ts) IS NOT NULL),
r AS (SELECT crash_id, min(received_ts) AS arrived FROM receipts GROUP BY crash_id)
"""
LATE_REPORT_SHARE_SQL = f"""
WITH {_TIMES_SQL},
m AS (SELECT strftime(timezone('UTC', crashed), '%Y-%m') AS month, count(*) AS crashes, count(arrived) AS received,
             count(*) FILTER (WHERE epoch_us(arrived) - epoch_us(crashed) > 30 * 86400000000) AS late
      FROM t LEFT JOIN r USING (crash_id) GROUP BY month)
SELECT month, crashes, received, late, CASE WHEN received > 0 THEN late / received END AS late_share FROM m
"""


def arrivals(units: DataFrame, receipts: DataFrame) -> DataFrame:
    """``crash_id, crashed, arrived``: each crash that has a time, with the first receipt of
    any of its units (NULL if none).  Either side is reduced to a row for each crash first."""
    crashed = units.groupBy("crash_id").agg(F.min("crash_ts").alias("crashed")).where("crashed IS NOT NULL")
    return crashed.join(receipts.groupBy("crash_id").agg(F.min("received_ts").alias("arrived")), "crash_id", "left")


def late_report_share(units: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per UTC month of crash time: ``crashes``, those ``received``, those of them that arrived
    more than `LATE_DAYS` days after the crash, and their share."""
    delay = F.unix_micros("arrived") - F.unix_micros("crashed")
    counts = arrivals(units, receipts).groupBy(utc_month("crashed").alias("month")).agg(
        F.count("*").alias("crashes"), F.count("arrived").alias("received"), F.count_if(delay > LATE_DAYS * 86_400_000_000).alias("late"))
    return counts.withColumn("late_share", F.when(F.col("received") > 0, F.col("late") / F.col("received")))


EXPECTED_CRASH_COUNTS_SQL = f"""
WITH RECURSIVE {_TIMES_SQL},
both_times AS (
    SELECT 12 * year(timezone('UTC', crashed)) + month(timezone('UTC', crashed)) AS m,
           12 * year(timezone('UTC', arrived)) + month(timezone('UTC', arrived)) AS a
    FROM t JOIN r USING (crash_id) WHERE arrived IS NOT NULL),
last AS (SELECT max(greatest(m, a)) AS latest FROM both_times),
lags AS (SELECT m, greatest(a - m, 0) AS lag, latest - m AS age, count(*) AS n FROM both_times, last GROUP BY ALL),
steps AS (SELECT unnest(range((SELECT max(age) FROM lags))) AS j),
growth AS (
    SELECT j, CASE WHEN coalesce(sum(n) FILTER (WHERE lag <= j), 0) = 0 THEN 1
                   ELSE sum(n) FILTER (WHERE lag <= j + 1) / sum(n) FILTER (WHERE lag <= j) END AS g
    FROM steps LEFT JOIN lags ON age > j GROUP BY j),
months AS (SELECT m, age, sum(n) AS reported FROM lags GROUP BY m, age)
SELECT format('{{:04d}}-{{:02d}}', (m - 1) // 12, (m - 1) % 12 + 1) AS month, CAST(age AS BIGINT) AS age,
       CAST(reported AS BIGINT) AS reported,
       reported * coalesce((SELECT product(g) FROM growth WHERE j >= age), 1) AS expected
FROM months
"""


def _month_number(ts: str) -> Column:
    day = utc_date(ts)
    return (F.year(day) * 12 + F.month(day)).cast("bigint")


def expected_crash_counts(units: DataFrame, receipts: DataFrame) -> DataFrame:
    """How many crashes each month will have once late reports are in (chain ladder).

    ``month``, its ``age`` in months at the latest time in the data, the crashes
    ``reported`` so far, and ``expected``: the reported ones times the growth that older
    months showed from that age on.  Crashes without a time or a receipt are left out.
    """
    dated = arrivals(units, receipts).where("arrived IS NOT NULL").select(_month_number("crashed").alias("m"), _month_number("arrived").alias("a"))
    # From here on there is at most a row for each pair of months.
    pairs = materialize(dated.groupBy("m", "a").agg(F.count("*").alias("n")), "months_of_arrival")
    latest = pairs.agg(F.max(F.greatest("m", "a"))).head()[0]
    lags = pairs.select("m", F.greatest(F.col("a") - F.col("m"), F.lit(0)).alias("lag"), (F.lit(latest).cast("bigint") - F.col("m")).alias("age"), "n")
    # A crash counts as reported at age j from its lag on, in months old enough to have been seen at age j + 1.
    seen = lags.where("age > 0").select("n", "lag", F.explode(F.sequence(F.lit(0), F.col("age") - 1)).alias("j"))
    growth = seen.groupBy("j").agg(F.sum(F.when(F.col("lag") <= F.col("j"), F.col("n"))).alias("at"), F.sum(F.when(F.col("lag") <= F.col("j") + 1, F.col("n"))).alias("after"))
    later = Window.orderBy(F.desc("j")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factors = growth.select("j", F.product(F.coalesce(F.col("after") / F.col("at"), F.lit(1.0))).over(later).alias("factor"))
    months = lags.groupBy("m", "age").agg(F.sum("n").alias("reported"))
    month = F.format_string("%04d-%02d", F.floor((F.col("m") - 1) / 12), (F.col("m") - 1) % 12 + 1)
    return months.join(factors, F.col("age") == F.col("j"), "left").select(
        month.alias("month"), "age", "reported", (F.col("reported") * F.coalesce("factor", F.lit(1.0))).alias("expected"))
