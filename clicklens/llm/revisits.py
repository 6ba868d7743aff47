"""Resolve "not modified" captures of a web archive to the response they confirm.

A crawler that asks for a page it already has may get status 304: a capture
without content. Its content is that of the latest earlier full response for
the same page, if their validators agree. Archives name pages by URL, and one
page is often fetched under several spellings, so captures are matched by a
canonical form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query parameters that tell where a visitor came from and don't change the page.
TRACKING = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|$)"
#: Headers of a full response that a 304 can't change: those that describe the content it doesn't have, and those of the connection.
KEPT_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "transfer-encoding", "connection",
                "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "upgrade")
#: Seconds that one window spans. A page's captures are cut into such pieces, so one that is fetched all the time is spread out.
PIECE_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """One form for all spellings of a page's address.

    Scheme, ``www.``, user, default port, fragment, a closing slash and
    tracking parameters are left out, the host is in lower case and the other
    parameters are sorted. NULL stays NULL.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[^/?@]*@)?([^/?]*)", 1)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"),
                                  lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    return F.when(url.isNotNull(), F.concat(host, path, F.when(F.size(query) > 0, F.concat(
        F.lit("?"), F.array_join(query, "&"))).otherwise("")))


def _header(name: str) -> Column:
    return F.get(F.transform(F.filter("headers", lambda h: F.lower(h["name"]) == name), lambda h: F.trim(h["value"])), F.lit(0))


def _merged(stored: Column, fresh: Column) -> Column:
    """The stored headers, with those that a 304 may change replaced by its own."""
    allowed = F.filter(fresh, lambda h: ~F.lower(h["name"]).isin(*KEPT_HEADERS))
    names = F.transform(allowed, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.array_contains(names, F.lower(h["name"]))), allowed)


def resolve(captures: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """One row for each "not modified" capture: what it confirms and with which headers.

    ``captures`` has ``record_id``, ``url``, ``fetched_at`` (timestamp),
    ``status`` and ``headers`` (array of name and value); other columns are
    ignored. Full responses are those with status 200.

    The result has ``record_id``, ``page`` (the canonical URL), ``fetched_at``,
    ``outcome``, ``refers_to`` and ``headers``. The outcome is ``resolved``;
    ``changed`` if the latest earlier response has another entity tag or, where
    no tag can be compared, another modification time; or ``missing`` if there
    is no earlier response. Only resolved captures refer to a response and have
    merged headers. A response of the same moment isn't earlier; of several
    equally late ones the largest ``record_id`` counts. Captures without a URL
    or time are ``missing``. Repeated rows stay repeated.
    """
    second = F.unix_micros("fetched_at")
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("page"), "fetched_at", (F.col("status") == 200).alias("full"),
        second.alias("at"), F.floor(second / (piece_seconds * 1_000_000)).alias("piece"),
        F.coalesce("headers", F.array().cast(captures.schema["headers"].dataType)).alias("headers"),
        F.regexp_replace(_header("etag"), r"^W/", "").alias("tag"), _header("last-modified").alias("modified"))
    response = F.when(F.col("full") & F.col("at").isNotNull(), F.struct("at", "record_id", "tag", "modified", "headers"))
    known = F.col("page").isNotNull()
    earlier = Window.partitionBy("page", "piece").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    near = rows.where(known).withColumn("near", F.max(response).over(earlier)).where(~F.col("full"))
    # The last response of each piece is carried to the later pieces of its page.
    before = Window.partitionBy("page").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.where(known).groupBy("page", "piece").agg(F.max(response).alias("last")).select(
        "page", "piece", F.last("last", ignorenulls=True).over(before).alias("far"))
    found = near.join(carried, ["page", "piece"], "left").withColumn("r", F.coalesce("near", "far")).drop("near", "far")
    unknown = rows.where(~known & ~F.col("full")).withColumn("r", F.lit(None).cast(found.schema["r"].dataType))
    same = F.coalesce(F.col("tag") == F.col("r.tag"), F.col("modified") == F.col("r.modified"), F.lit(True))
    outcome = F.when(F.col("r").isNull(), "missing").when(same, "resolved").otherwise("changed")
    return found.unionByName(unknown).withColumn("outcome", outcome).select(
        "record_id", "page", "fetched_at", "outcome",
        F.when(F.col("outcome") == "resolved", F.col("r.record_id")).alias("refers_to"),
        F.when(F.col("outcome") == "resolved", _merged(F.col("r.headers"), F.col("headers"))).alias("headers"))
