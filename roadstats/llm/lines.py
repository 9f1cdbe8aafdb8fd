"""Removal of lines that earlier documents hold, by sorted line hashes.

Hashes of all lines are range-partitioned and, within a range, sorted by hash,
document and position.  One pass over that order meets the first document of each
line before all others, so every later row is a repeat.  What comes back to a
document is no text but a bitmap of the lines it keeps, compressed to run lengths.

A line that makes up much of the corpus would fill one range.  Such lines are few,
whatever the size of the corpus, so their first documents are found beforehand with
a partial sum in each task, and their repeats are marked where they are read.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.session import materialize

#: ASCII white space, which is stripped from both ends of a line before lines are compared.
_SPACE = " \t\n\x0b\x0c\r"
#: Lines that make up at least one part in so many of all lines are handled beforehand.
_FREQUENT = 2048

#: What `line_dedup_report` returns, for the default of at least 10 characters.
LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
marked AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _document(key: str, text: str) -> Column:
    """Tells documents apart and orders them: by id, those without one last."""
    return F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("id"), F.xxhash64(text).alias("text"))


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Document, position and 128-bit hash of each line that is long enough to count."""
    line = F.btrim("line", F.lit(_SPACE))
    return (docs.select("doc", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .select("doc", "pos", F.translate(line, ascii_uppercase, ascii_lowercase).alias("line"))
            .where(F.length("line") >= min_chars)
            .select(F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"), "doc", "pos"))


def _frequent(lines: DataFrame) -> DataFrame:
    """First document of each line that makes up a large part of all; at most `_FREQUENT` rows."""
    least = max(1, -(-lines.count() // _FREQUENT))
    # A line is no more frequent than the hashes that begin as its own does, and those are soon counted.
    begins = F.shiftright("h", 48)
    crowded = lines.groupBy(begins.alias("begins")).agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return (lines.join(F.broadcast(crowded.select("begins")), begins == F.col("begins"), "left_semi")
            .groupBy("h", "g").agg(F.count("*").alias("n"), F.min("doc").alias("first")).where(F.col("n") >= least)
            .select("h", "g", "first"))


def keep_bitmaps(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc`` and ``runs`` of each document that loses lines, given ``doc`` and ``text``.

    ``runs`` is the bitmap of kept lines as run lengths: so many lines ``kept``, then so
    many ``dropped``, and so on; all lines after the last run are kept.
    """
    lines = materialize(_lines(docs, min_chars), "lines")
    frequent = materialize(_frequent(lines), "frequent_lines")
    marked = lines.join(F.broadcast(frequent), ["h", "g"], "left")
    ordered = Window.partitionBy("h", "g").orderBy("doc", "pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = (marked.where(F.col("first").isNull()).select("h", "g", "doc", "pos").repartitionByRange("h", "g")
              .withColumn("first", F.first("doc").over(ordered)))
    repeats = marked.select("doc", "pos", "first").unionByName(others.select("doc", "pos", "first")).where("doc > first")
    # Lines of one run have the same number of kept lines before them.
    by_place = Window.partitionBy("doc").orderBy("pos")
    runs = (repeats.select("doc", "pos", (F.col("pos") + 1 - F.dense_rank().over(by_place)).alias("before"))
            .groupBy("doc", "before").agg((F.max("pos") - F.min("pos") + 1).alias("dropped")))
    gap = F.col("before") - F.lag("before", 1, 0).over(Window.partitionBy("doc").orderBy("before"))
    return (runs.select("doc", F.struct("before", gap.alias("kept"), "dropped").alias("run"))
            .groupBy("doc").agg(F.sort_array(F.collect_list("run")).alias("runs"))
            .select("doc", F.transform("runs", lambda r: F.struct(r["kept"].alias("kept"), r["dropped"].alias("dropped"))).alias("runs")))


def apply_bitmap(text: str | Column, runs: str | Column) -> Column:
    """The lines of ``text`` that the bitmap keeps."""
    flags = F.flatten(F.transform(runs, lambda r: F.concat(F.array_repeat(F.lit(True), r["kept"]), F.array_repeat(F.lit(False), r["dropped"]))))
    # Lines after the last run have no flag.
    kept = F.zip_with(F.split(text, "\n"), flags, lambda line, flag: F.when(F.coalesce(flag, F.lit(True)), line))
    return F.array_join(F.filter(kept, lambda line: line.isNotNull()), "\n")


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10) -> DataFrame:
    """Every document without the lines that an earlier document holds.

    Lines are compared without white space at both ends and with A-Z as a-z; those
    shorter than ``min_chars`` always stay.  A line stays as often as it occurs in the
    document with the smallest id that holds it.  Returns ``key``, ``clean_text``,
    ``n_lines`` (before), ``n_dropped`` and ``runs`` (see `keep_bitmaps`; NULL if all
    lines stay), a row for each row of ``docs``.

    A NULL text is one empty line.  Repeated rows are one document and keep the same
    lines.  Different texts under one id are different documents, ordered by a hash;
    documents without an id come last.  An empty table gives no rows, and other columns
    are ignored.
    """
    docs = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text")).select("id", "text", _document("id", "text").alias("doc"))
    found = docs.join(keep_bitmaps(docs.select("doc", "text"), min_chars), "doc", "left")
    dropped = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["dropped"])
    return found.select(F.col("id").alias(key), F.when(F.col("runs").isNull(), F.col("text")).otherwise(apply_bitmap("text", "runs")).alias("clean_text"),
                        F.size(F.split("text", "\n")).cast("bigint").alias("n_lines"), F.coalesce(dropped, F.lit(0)).alias("n_dropped"), "runs")
