"""Crawl records that only say "not modified", given their page back.

A revisit record has no content of its own: it repeats the latest earlier full
response from the same address. That response is found by an as-of join over all
records in order of address and time. They are dealt out by ranges of that order,
so the captures of one very popular address spread over many tasks; what a range
lacks at its beginning is the last response before it, found among one row for
each address and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeledger.session import new_run_dir

#: Headers by which a "not modified" answer renews those of the stored response.
RENEWED = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "warning")


def canonical_url(url: Column) -> Column:
    """An address without scheme, ``www.``, default port and fragment, its host in
    lower case and its query's parts sorted. Null without a ``://``."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1)), r"^www\.|:(?:80|443)?$", "")
    path = F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")), "&")
    whole = F.concat(host, F.when(path == "", "/").otherwise(path), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(F.instr(url, "://") > 0, whole)


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ by case, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    return F.map_from_arrays(names, F.transform(
        names, lambda name: F.element_at(F.filter(entries, lambda e: F.lower(e["key"]) == name), -1)["value"]))


def resolve_revisits(records: DataFrame, renewed: Sequence[str] = RENEWED) -> DataFrame:
    """The content of every revisit record.

    ``records`` holds ``record_id`` (unique), ``url``, ``time``, ``type``
    (``response`` or ``revisit``), ``headers`` (a map) and ``payload``. Returns for
    each revisit ``(record_id, url, time, response_id, status, headers,
    payload)``. ``status`` is ``resolved``, ``changed`` if the two records have
    different values of ``etag`` or ``last-modified``, or ``missing`` if no
    response came earlier; only resolved ones get headers and a payload. The
    headers are the response's, with the ``renewed`` ones taken from the revisit.

    A response at the very time of the revisit isn't earlier. Of several at one
    time the largest ``record_id`` counts. Revisits with a null or malformed URL or
    without a time are ``missing``; other types of record are ignored.
    """
    spark = records.sparkSession
    run = new_run_dir(spark, "revisits")
    order = ["key", "time", "full", "record_id"]
    (records.where("type in ('response', 'revisit')").select("record_id", canonical_url(F.col("url")).alias("key"), "time", (F.col("type") == "response").alias("full"))
     .where("key is not null and time is not null").repartitionByRange(*order).withColumn("part", F.spark_partition_id())
     .write.parquet(f"{run}/ordered"))
    ordered = spark.read.parquet(f"{run}/ordered")
    response = F.when(F.col("full"), F.col("record_id"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.last(response, ignorenulls=True).over(before(Window.partitionBy("part", "key").orderBy(*order[1:])))
    ends = ordered.groupBy("part", "key").agg(F.max_by(response, F.when(F.col("full"), F.struct("time", "record_id"))).alias("last"))
    ends = ends.select("part", "key", F.last("last", ignorenulls=True).over(before(Window.partitionBy("key").orderBy("part"))).alias("carried"))
    found = (ordered.withColumn("inside", inside).where("not full").join(ends, ["part", "key"])
             .select(F.col("record_id").alias("revisit"), F.coalesce("inside", "carried").alias("response_id")))

    revisits = (records.where("type = 'revisit'").select("record_id", "url", "time", _lower_names(F.col("headers")).alias("new"))
                .join(found, F.col("record_id") == F.col("revisit"), "left").drop("revisit"))
    responses = records.where("type = 'response'").select(F.col("record_id").alias("response_id"), _lower_names(F.col("headers")).alias("old"), "payload")
    joined = revisits.join(responses, "response_id", "left")
    differs = [F.coalesce(F.element_at("new", name) != F.element_at("old", name), F.lit(False)) for name in ("etag", "last-modified")]
    status = F.when(F.col("response_id").isNull(), "missing").when(differs[0] | differs[1], "changed").otherwise("resolved")
    fresh = F.map_filter("new", lambda name, _: name.isin(*renewed))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(fresh), name)), fresh)
    done = F.col("status") == "resolved"
    return joined.withColumn("status", status).select(
        "record_id", "url", "time", "response_id", "status", F.when(done, merged).alias("headers"), F.when(done, F.col("payload")).alias("payload"))
