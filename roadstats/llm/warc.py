"""Resolution of not-modified revisits in web archives.

A crawler that is told "not modified" stores a revisit record without a body.
The page it stands for is the latest earlier full response of the same URL, if
the validators of both agree.  Its headers are those of that response, updated
by the ones a not-modified answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.session import materialize

#: Headers that describe one message or its body; a not-modified answer never changes them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Host and path that spellings of one address share: no scheme, ``www.``, default port or fragment."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), r"^www\.|:(80|443)$", "")
    rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    return F.concat(host, F.when(rest.startswith("/"), rest).otherwise(F.concat(F.lit("/"), rest)))


def _lowered(headers: Column) -> Column:
    """Header names in lower case; of names that then agree the last one counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_entries(F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)))


def _validator(headers: Column, name: str) -> Column:
    value = F.try_element_at(headers, F.lit(name))
    return F.regexp_replace(value, "^W/", "") if name == "etag" else value


def resolve_revisits(records: DataFrame, slice_by: str = "day") -> DataFrame:
    """Every revisit of ``records`` with the response it stands for.

    ``records`` has ``record_id``, ``record_type`` (``response`` or
    ``revisit``), ``url``, ``captured_at``, ``status``, ``headers`` (a map) and
    ``body``; other columns are carried.  The revisits come back with
    ``outcome``, ``response_id`` and the merged ``headers``, ``status`` and
    ``body``.  ``outcome`` is

    * ``resolved``: an ETag agrees, or without two ETags the Last-Modified dates do;
    * ``unchecked``: there is a response but no validator that both carry;
    * ``changed``: validators differ, so the body is unknown;
    * ``missing``: no full response is earlier.  Without a URL or a time this is always so.

    Responses of status 200 count.  Of several at one time the one with the
    greatest id counts; one at the time of the revisit is not earlier.
    Repeated revisits are resolved alike.

    The as-of join works within one URL and one ``slice_by`` of time and takes
    the last response of earlier slices from a summary, so a URL that holds a
    large share of all records is spread over many tasks.  Bodies move once, and
    only to the revisits they resolve.
    """
    known = records.withColumns({"_url": canonical_url(F.col("url")), "_headers": _lowered(F.coalesce("headers", F.create_map().cast("map<string,string>"))),
                                 "_slice": F.date_trunc(slice_by, "captured_at")})
    full = known.where("record_type = 'response' and status = 200 and _url is not null and captured_at is not null")
    told = F.struct(F.col("captured_at").alias("at"), F.col("record_id").alias("id"),
                    _validator(F.col("_headers"), "etag").alias("etag"), _validator(F.col("_headers"), "last-modified").alias("modified"))
    full = full.select("_url", "_slice", "captured_at", told.alias("_told"))
    revisits = known.where("record_type = 'revisit'").drop("body", "status", "headers").withColumn("_row", F.monotonically_increasing_id())
    revisits = materialize(revisits, "revisits")
    asked = revisits.select("_url", "_slice", "captured_at", "_row").where("_url is not null and captured_at is not null")

    last = full.groupBy("_url", "_slice").agg(F.max("_told").alias("_last"))
    slices = asked.select("_url", "_slice").distinct().join(last, ["_url", "_slice"], "full")
    before = slices.withColumn("_before", F.last("_last", ignorenulls=True).over(
        Window.partitionBy("_url").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)))
    events = asked.withColumn("_told", F.lit(None).cast(full.schema["_told"].dataType)).unionByName(
        full.withColumn("_row", F.lit(None).cast("long")))
    # At one time revisits come first, so they never see a response that is not earlier.
    in_order = Window.partitionBy("_url", "_slice").orderBy("captured_at", F.col("_told").isNotNull(), "_told")
    seen = (events.withColumn("_seen", F.last("_told", ignorenulls=True).over(in_order)).where("_row is not null")
            .join(before.select("_url", "_slice", "_before"), ["_url", "_slice"])
            .select("_row", F.coalesce("_seen", "_before").alias("_base")))

    found = revisits.join(seen, "_row", "left").drop("_row", "_url", "_slice")
    etag, modified = _validator(F.col("_headers"), "etag"), _validator(F.col("_headers"), "last-modified")
    agrees = F.coalesce(etag == F.col("_base.etag"), modified == F.col("_base.modified"))
    found = found.withColumn("outcome", F.when(F.col("_base").isNull(), "missing").when(agrees, "resolved")
                             .when(~agrees, "changed").otherwise("unchecked"))
    found = found.withColumn("response_id", F.when(F.col("outcome").isin("resolved", "unchecked"), F.col("_base.id"))).drop("_base")
    # Revisits without a response match nothing; a number of their own spreads them over the tasks.
    spread = F.when(F.col("response_id").isNull(), F.xxhash64("record_id", "captured_at").bitwiseOR(F.lit(1))).otherwise(F.lit(0))
    found = found.withColumn("_body", F.struct(F.col("response_id").alias("id"), spread.cast("long").alias("spread")))
    bodies = known.where("record_type = 'response' and status = 200 and record_id is not null").select(
        F.struct(F.col("record_id").alias("id"), F.lit(0).cast("long").alias("spread")).alias("_body"),
        F.col("_headers").alias("_old"), "status", "body")
    new = F.map_filter("_headers", lambda k, v: ~k.isin(*FIXED_HEADERS))
    merged = F.map_concat(F.map_filter("_old", lambda k, v: ~F.map_contains_key(new, k)), new)
    return (found.join(bodies.dropDuplicates(["_body"]), "_body", "left").drop("_body")
            .withColumn("headers", F.coalesce(merged, F.col("_headers"))).drop("_headers", "_old"))
