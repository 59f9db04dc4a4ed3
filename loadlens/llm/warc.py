"""Crawl archive records, with "not modified" revisits given back the page they stand for.

A crawler that fetches a page again may get a 304 answer, which has headers but no page. The page is
that of the latest earlier full answer for the same address, provided the validators of both agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from loadlens.llm.columns import bind
from loadlens.operators.dims import reliable_checkpoint

#: Headers of a 304 answer that replace those of the stored one; the others describe the missing body.
REPLACED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")

_LINE = "\r\n"


def header_map(block: Column) -> Column:
    """The ``Name: value`` lines of a header block as a map with lower-case names; the last of a name counts."""
    pairs = F.transform(F.filter(F.split(block, _LINE), lambda line: line.contains(":")), lambda line: F.struct(
        F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"), F.trim(F.substr(line, F.instr(line, ":") + 1)).alias("value")))

    def last_of_each(found: Column) -> Column:
        names = found["name"]
        return F.map_from_entries(F.filter(found, lambda p, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), p["name"])))

    return bind(pairs, last_of_each)


def parse_records(raw: DataFrame) -> DataFrame:
    """Fields of WARC records held whole in the string column ``record``.

    Returns record_id, url, fetched_at, kind (``response``, ``revisit`` and so on), status, headers and
    body. What a record lacks is null; text that is no record gives a row of nulls.
    """
    part = lambda k: F.get("parts", F.lit(k))
    parsed = raw.select(F.split("record", _LINE * 2, 3).alias("parts")).select(
        bind(part(0), header_map).alias("warc"), part(1).alias("http"), part(2).alias("body"))
    return parsed.select(
        F.col("warc")["warc-record-id"].alias("record_id"), F.col("warc")["warc-target-uri"].alias("url"),
        F.try_to_timestamp(F.col("warc")["warc-date"]).alias("fetched_at"), F.col("warc")["warc-type"].alias("kind"),
        F.regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1).try_cast("int").alias("status"), bind(F.col("http"), header_map).alias("headers"), "body")


def canonical_url(url: Column) -> Column:
    """The address without scheme, fragment, default port and case of the host, its parameters sorted."""
    part = lambda k: F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)([^?#]*)\??([^#]*)", k)
    host = F.regexp_replace(F.lower(part(1)), r":(80|443)?$", "")
    path = F.when(part(2) == "", "/").otherwise(part(2))
    query = F.array_join(F.array_sort(F.split(part(3), "&")), "&")
    return F.when(host == "", F.trim(url)).otherwise(F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query))))


def latest_before(records: DataFrame) -> DataFrame:
    """Give every record ``source``, the newest full answer for its address that is older than it.

    An address may have any share of the records. They are looked at day by day, and the newest answer
    of the days before comes from a table with one row per address and day.
    """
    is_full = (F.col("kind") == "response") & (F.col("status") == 200)
    answer = F.when(is_full, F.struct("fetched_at", "record_id", "etag", "modified"))
    dated = records.withColumn("day", F.to_date("fetched_at")).withColumn("answer", answer)
    same_day = Window.partitionBy("address", "day").orderBy(F.unix_micros("fetched_at")).rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = dated.groupBy("address", "day").agg(F.max("answer").alias("newest"))
    days = days.select("address", "day", F.max("newest").over(earlier).alias("carried"))
    return (dated.withColumn("today", F.max("answer").over(same_day)).join(days, ["address", "day"], "left")
            .withColumn("source", F.coalesce("today", "carried")).drop("answer", "today", "carried", "day"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Complete the 304 answers among ``records`` (as parse_records gives them), one row per record.

    Adds ``outcome`` and ``source_id``. ``full`` records stand as they are. A revisit is ``resolved`` if
    the newest older full answer for its address has the same entity tag, or the same time of change
    where one of them has no tag; it takes that answer's body, status and headers, with those of
    REPLACED from its own. It is ``changed`` if validators differ or neither has any, and ``missing`` if
    there is no such answer or it has no address or time. Of answers of the same second the one with the
    largest id counts. Repeated revisits are each resolved; of full records with one id, one is used.
    """
    tag = F.regexp_replace(F.col("headers")["etag"], "^W/", "")
    # All but the bodies, which only completed records need again.
    marked = reliable_checkpoint(records.select(
        "record_id", "fetched_at", "kind", "status", canonical_url(F.col("url")).alias("address"), tag.alias("etag"),
        F.col("headers")["last-modified"].alias("modified"), F.col("headers").alias("own_headers"), "url"))
    revisit = (F.col("kind") == "revisit") | (F.col("status") == 304)
    found = latest_before(marked.where(F.coalesce(revisit | (F.col("kind") == "response"), F.lit(False))).drop("url", "own_headers")
                          .distinct()).where(revisit).select("record_id", "fetched_at", "address", "source")
    same = F.coalesce(F.col("etag") == F.col("source.etag"), F.col("modified") == F.col("source.modified"), F.lit(False))
    revisits = marked.where(revisit).join(found.distinct(), ["record_id", "fetched_at", "address"], "left").withColumn(
        "outcome", F.when(F.col("source").isNull(), "missing").when(same, "resolved").otherwise("changed")).withColumn(
        "source_id", F.when(F.col("outcome") == "resolved", F.col("source.record_id")))
    bodies = records.where((F.col("kind") == "response") & (F.col("status") == 200)).dropDuplicates(["record_id"]).select(
        F.col("record_id").alias("sought"), F.lit(True).alias("found"), F.col("status").alias("full_status"),
        F.col("headers").alias("full_headers"), "body")
    # Revisits without a source are dealt by their own id, which matches nothing, instead of all by NULL.
    revisits = revisits.withColumn("sought", F.coalesce("source_id", "record_id")).withColumn("found", F.col("source_id").isNotNull())
    kept = F.map_filter("own_headers", lambda name, _: name.isin(*REPLACED))
    merged = bind(kept, lambda own: F.map_concat(F.map_filter("full_headers", lambda name, _: ~F.map_contains_key(own, name)), own))
    completed = revisits.join(bodies, ["sought", "found"], "left").select(
        "record_id", "url", "fetched_at", "kind", F.coalesce("full_status", "status").alias("status"),
        F.coalesce(merged, "own_headers").alias("headers"), "body", "outcome", "source_id")
    full = records.where(F.coalesce(~revisit, F.lit(True))).select(
        "record_id", "url", "fetched_at", "kind", "status", "headers", "body", F.lit("full").alias("outcome"), F.lit(None).cast("string").alias("source_id"))
    return full.unionByName(completed)
