"""Resolves WARC revisit records to the responses they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
It stands for the latest earlier full response of the same canonical URL, as
long as its validators agree with that response's. The replayed headers are the
response's, updated by those of the revisit that a 304 answer may change.

The as-of join sorts all records by URL and time over range partitions, so that
one URL may fill any number of them. Each partition carries the last response
forward; what reaches over a border comes from a summary of one row for each
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.common import stage

#: Fields that describe the stored body or a single connection. A 304 answer
#: does not change them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
    "te", "trailer", "transfer-encoding", "upgrade",
)
#: Query parameters that tell where a visitor came from, not what is shown.
TRACKING = r"(?:utm_[a-z]+|ref|gclid|fbclid|sessionid|phpsessid|jsessionid)"


def canonical_url(url: Column) -> Column:
    """The URL without what does not change the page: scheme, `www.`, default
    port, fragment, tracking parameters, order of parameters, final slash."""
    plain = F.regexp_replace(F.trim(url), r"(?i)^https?://|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^[^/?]*", 0)), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    fields = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda x: (x != "") & ~x.rlike(f"(?i)^{TRACKING}(=|$)"))
    query = F.array_join(F.array_sort(fields), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case the last wins."""
    names = F.transform(F.map_keys(headers), F.lower)
    values = F.map_values(headers)
    last = F.filter(
        F.transform(names, lambda x, i: F.struct(x.alias("key"), F.get(values, i).alias("value"), i.alias("i"))),
        lambda e: ~F.array_contains(F.slice(names, e["i"] + 2, F.size(names)), e["key"]),
    )
    return F.when(headers.isNotNull(), F.map_from_entries(F.transform(last, lambda e: F.struct(e["key"], e["value"]))))


def merged_headers(stored: Column, update: Column) -> Column:
    """The stored response's headers, with those that `update` may replace."""
    changes = F.map_filter(update, lambda k, _: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter(stored, lambda k, _: ~F.coalesce(F.map_contains_key(changes, k), F.lit(False)))
    return F.map_concat(kept, changes)


def _validators_agree(stored: Column, update: Column) -> Column:
    """Whether a revisit can stand for the stored response: its entity tag is
    the same (weak or strong) or, without tags, its modification time. False
    when there is neither to compare."""
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    return F.coalesce(tag(stored) == tag(update), stored["last-modified"] == update["last-modified"], F.lit(False))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record: record_id, url, response_id, status, headers.

    `records` has record_id (long), kind ('response' or 'revisit'), url, time
    and headers (map of strings). A response counts as earlier if its time is,
    or at the same time its record_id is smaller. `status` tells the outcome:

    - resolved: `response_id` names the response whose body to replay, and
      `headers` are those to replay it with
    - changed: the latest earlier response has other validators
    - missing: there is no earlier response, or the revisit has no url or time

    Repeated records are resolved each.
    """
    headers = _lower_names(F.col("headers"))
    known = records.where(F.col("kind").isin("response", "revisit")).select(
        "record_id", "kind", F.col("url").alias("given_url"), canonical_url(F.col("url")).alias("url"), "time", headers.alias("headers")
    )
    dated = known.where(F.col("url").isNotNull() & F.col("time").isNotNull())
    order = ["url", "time", "record_id"]
    # Written once: the borders between ranges come from a sample, and must be
    # the same for both passes below.
    sorted_rows = stage(dated.repartitionByRange(*order, F.xxhash64("kind")).withColumn("part", F.spark_partition_id()), "records")
    response = F.when(F.col("kind") == "response", F.struct("time", "record_id", "headers"))
    within = Window.partitionBy("part", "url").orderBy("time", "record_id", "kind").rowsBetween(Window.unboundedPreceding, -1)
    local = sorted_rows.withColumn("response", F.last(response, True).over(within))
    # The last response of each part's last URL is all that can reach beyond it.
    last = sorted_rows.groupBy("part").agg(F.max("url").alias("url"), F.min("url").alias("first_url"))
    ends = (
        sorted_rows.where("kind = 'response'")
        .join(last.select("part", "url"), ["part", "url"])
        .groupBy("part", "url")
        .agg(F.max(F.struct("time", "record_id")).alias("end"))
        .join(sorted_rows.where("kind = 'response'").select("part", "url", F.struct("time", "record_id").alias("end"), F.col("headers").alias("end_headers")), ["part", "url", "end"])
        .dropDuplicates(["part", "url"])
    )
    before = Window.partitionBy("first_url").orderBy("part", "is_target").rowsBetween(Window.unboundedPreceding, -1)
    end = F.struct(F.col("end.time").alias("time"), F.col("end.record_id").alias("record_id"), F.col("end_headers").alias("headers"))
    carried = (
        ends.select(F.col("url").alias("first_url"), "part", F.lit(1).alias("is_target"), end.alias("end"))
        .unionByName(last.select("first_url", "part", F.lit(0).alias("is_target"), F.lit(None).cast(local.schema["response"].dataType).alias("end")))
        .withColumn("carried", F.last("end", True).over(before))
        .where("is_target = 0 and carried is not null")
        .select("part", F.col("first_url").alias("url"), "carried")
    )
    found = local.where("kind = 'revisit'").join(carried, ["part", "url"], "left").select(
        "record_id", "given_url", "headers", F.coalesce("response", "carried").alias("response")
    )
    undated = known.where("kind = 'revisit' and (url is null or time is null)").select(
        "record_id", "given_url", "headers", F.lit(None).cast(local.schema["response"].dataType).alias("response")
    )
    agree = _validators_agree(F.col("response.headers"), F.col("headers"))
    status = F.when(F.col("response").isNull(), "missing").when(agree, "resolved").otherwise("changed")
    resolved = F.col("status") == "resolved"
    return (
        found.unionByName(undated)
        .withColumn("status", status)
        .select(
            "record_id",
            F.col("given_url").alias("url"),
            F.when(resolved, F.col("response.record_id")).alias("response_id"),
            "status",
            F.when(resolved, merged_headers(F.col("response.headers"), F.col("headers"))).alias("headers"),
        )
    )
