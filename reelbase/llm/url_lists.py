"""Blocklists whose entries come and go, applied to captures as of their fetch time.

A list arrives as dated entries: from ``listed_at`` on, an address (a host, which covers
its subdomains, a host and path prefix, or a full URL with its query) is blocked under a category or, with a null
category, released again. Entries become validity intervals, and an as-of join gives each
capture the entry in force for every address it falls under. The most specific entry that
is in force decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host without port and ``www.``, and the path's segments, of a URL with or without scheme."""
    bare = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    pieces = F.split(bare, "/")
    authority = F.regexp_replace(F.lower(pieces[0]), r"^.*@|:\d*$", "")
    host = F.regexp_replace(authority, r"^www\.|\.$", "")
    return host, F.filter(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))), lambda p: p != "")


def query_string(url: Column) -> Column:
    """The URL's query with its question mark, or an empty text."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*+(\?[^#]+)", 1)


def covering_addresses(url: Column) -> Column:
    """Every address an entry could block the URL by: parent hosts, the host with each leading path, and the whole with its query.

    Entries for ``example.org`` cover ``a.example.org``; a URL without a host falls under none.
    """
    host, path = address_parts(url)
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    depths = F.when(F.size(path) > 0, F.sequence(F.lit(1), F.size(path)))
    prefixes = F.transform(depths, lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, 1, i), "/")))
    whole = F.array(entry_address(url))
    return F.when(host != "", F.array_distinct(F.concat(parents, F.coalesce(prefixes, F.array().cast("array<string>")), whole)))


def entry_address(address: Column) -> Column:
    """A list entry's address in the spelling of :func:`covering_addresses`."""
    host, path = address_parts(address)
    return F.when(host != "", F.concat(F.array_join(F.concat(F.array(host), path), "/"), query_string(address)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """address, category, valid_from, valid_to (exclusive; null while in force).

    ``entries`` has address, category and listed_at. A later entry of an address ends the
    earlier one; of several at one time the greatest category holds, and a release loses to
    a block. Entries without a date or a host are void. Intervals of releases are left out.
    """
    dated = (
        entries.select(entry_address(F.col("address")).alias("address"), "category", "listed_at")
        .where(F.col("address").isNotNull() & F.col("listed_at").isNotNull())
        .groupBy("address", "listed_at").agg(F.max("category").alias("category"))
    )
    later = F.lead("listed_at").over(Window.partitionBy("address").orderBy("listed_at"))
    spans = dated.select("address", "category", F.col("listed_at").alias("valid_from"), later.alias("valid_to"))
    return spans.where(F.col("category").isNotNull())


def blocked_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Each capture with the entry that blocked it when it was fetched, if any.

    ``captures`` has the id column, url and fetched_at. Returns the id, url, fetched_at, blocked,
    and the deciding entry's address, category and valid_from. Repeated captures each get a
    row; one without a URL or fetch time is not blocked.

    The join is by whole (url, fetched_at) pairs, so repeats of a capture are looked up once;
    the planner splits the addresses of hosts that hold many captures.
    """
    asked = captures.select("url", "fetched_at").where(F.col("url").isNotNull() & F.col("fetched_at").isNotNull()).distinct()
    keys = asked.select("url", "fetched_at", F.explode(covering_addresses(F.col("url"))).alias("address"))
    spans = validity_intervals(entries)
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    hits = keys.join(spans, "address").where(in_force)
    specific = F.struct(F.length("address").alias("reach"), "address", "category", "valid_from")
    decided = hits.groupBy("url", "fetched_at").agg(F.max(specific).alias("entry"))
    return captures.select(id_col, "url", "fetched_at").join(decided, ["url", "fetched_at"], "left").select(
        id_col, "url", "fetched_at", F.col("entry").isNotNull().alias("blocked"),
        "entry.address", "entry.category", "entry.valid_from",
    )
