"""Judge web captures by the block lists that were in force when they were fetched.

A dated list entry holds from its date until the next one for the same address.
A capture asks for every address that covers it, and an as-of join gives it the last
interval of each that began by its time. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Captures and intervals of one address are put in order for so many seconds at a time.
SPAN_SECONDS = 86_400


def _address_parts(url: Column) -> tuple[Column, Column]:
    """Host in small letters without port, login or leading ``www.``, and path without query or fragment."""
    rest = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, r"^[^/?#]*", 0), r"^.*@|:\d*$", ""))
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)", 1)
    return F.regexp_replace(F.regexp_replace(host, r"\.$", ""), r"^www\.", ""), path


def covering_addresses(url: Column) -> Column:
    """Every list address that covers a URL: its host and the domains above it, and its host with each leading part of the path."""
    host, path = _address_parts(url)
    labels, folders = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda x: x != "")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    below = F.when(
        F.size(folders) > 0,
        F.transform(
            F.sequence(F.lit(1), F.size(folders)),
            lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, F.lit(1), i), "/")),
        ),
    )
    return F.when(host != "", F.array_distinct(F.concat(above, F.coalesce(below, F.array().cast("array<string>")))))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each address was listed: ``address``, ``listed_from`` and ``listed_until`` (null: still listed).

    ``entries`` has ``address`` (a domain, or a host with the start of a path),
    ``listed`` (true: put on the list, false: taken off) and ``dated``. Of several
    entries for an address at one time, one that lists it wins. Entries that lack
    a value are ignored.
    """
    host, path = _address_parts(F.col("address"))
    address = F.concat(host, F.regexp_replace(path, "/+$", ""))
    dated = entries.select(address.alias("address"), "listed", "dated").dropna().where("address != ''")
    changes = dated.groupBy("address", "dated").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("address").orderBy("dated")
    spans = changes.withColumn("listed_until", F.lead("dated").over(following)).where("listed")
    return spans.select("address", F.col("dated").alias("listed_from"), "listed_until")


def _last_begun(asked: DataFrame, intervals: DataFrame) -> DataFrame:
    """An as-of join: each of the ``asked`` with the last interval of its address that began by ``fetched_at``.

    Captures and intervals of an address are put in order together, and each interval is
    carried forward to the captures after it. That happens within spans of time, so an
    address that very many captures share is dealt over many tasks; only the last interval
    of each span goes on to later ones.
    """
    interval = F.struct("listed_from", "listed_until").alias("interval")
    span = F.floor(F.unix_seconds("at") / SPAN_SECONDS)
    listed = asked.join(intervals.select("address").distinct(), "address", "left_semi")
    begun = intervals.select("address", F.col("listed_from").alias("at"), interval)
    rows = listed.withColumn("at", F.col("fetched_at")).unionByName(begun, allowMissingColumns=True)
    rows = rows.withColumn("span", span).repartition("address", "span")
    inside = Window.partitionBy("address", "span").orderBy("at", F.col("fetched_at").isNotNull())
    spans = rows.groupBy("address", "span").agg(F.max("interval").alias("newest"))
    earlier = Window.partitionBy("address").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("address", "span", F.last("newest", ignorenulls=True).over(earlier).alias("carried"))
    found = rows.withColumn("last", F.last("interval", ignorenulls=True).over(inside)).where("fetched_at IS NOT NULL")
    found = found.join(spans, ["address", "span"]).withColumn("last", F.coalesce("last", "carried"))
    return found.select("url", "fetched_at", "address", "last.listed_from", "last.listed_until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture was on the list when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``; see
    ``validity_intervals`` for ``entries``. Returns ``page_id``, ``url``,
    ``fetched_at``, ``blocked``, ``n_entries`` (addresses in force that cover it)
    and the longest of them with its ``listed_from``. Repeated rows stay repeated.
    A capture without a host or a time is not blocked. A URL and time that many
    captures share is judged once, and no capture meets more than one interval of
    an address.
    """
    rows = captures.select("page_id", "url", "fetched_at")
    asked = rows.select("url", "fetched_at").dropna().distinct()
    asked = asked.select("url", "fetched_at", F.explode(covering_addresses(F.col("url"))).alias("address"))
    in_force = F.col("listed_from").isNotNull() & (F.col("listed_until").isNull() | (F.col("fetched_at") < F.col("listed_until")))
    found = _last_begun(asked, validity_intervals(entries)).where(in_force).groupBy("url", "fetched_at")
    longest = F.max(F.struct(F.length("address").alias("size"), "address", "listed_from")).alias("longest")
    verdicts = found.agg(F.count("*").alias("n_entries"), longest)
    return rows.join(verdicts, ["url", "fetched_at"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.col("n_entries").isNotNull().alias("blocked"),
        F.coalesce("n_entries", F.lit(0)).alias("n_entries"),
        F.col("longest.address").alias("address"),
        F.col("longest.listed_from").alias("listed_from"),
    )
