"""Crawl index and web-archive sources.

``parse_capture_index`` types index lines; ``select_captures`` is the index lookup (a
filter plus a top-k that keeps only ``limit`` rows per partition before merging);
``fetch_archive_records`` slices each capture's byte range out of its archive file in the
JVM and decompresses only that slice; ``archive_pages`` turns records into pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.functions.archive import gunzip, record_page
from offerlens.functions.columns import host_suffixes, normalize_domain, parse_utc_digits, url_host
from offerlens.functions.joins import bounded_broadcast

CAPTURE_FIELDS = ["url", "timestamp", "filename", "offset", "length", "digest", "status"]
SITE_CAPTURE_FIELDS = ["url", "timestamp", "filename", "offset", "length", "digest"]
CAPTURE_COLUMNS = ["url", "timestamp", "filename", "offset", "length", "digest", "status"]


def _integer_text(c: Column) -> Column:
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


# Strict JSON only: no single quotes, no NaN.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end-of-index-line"


def _parsed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once a row, however often later expressions use it."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _with_entries(lines: DataFrame) -> DataFrame:
    """Adds ``entries``: (key, value) of a line that is one JSON object, values as their own text; else NULL.

    The parser stops after the first value, so the line is put into a list before a known last
    element: text behind the object then breaks the list or adds elements to it.
    """
    wrapped = F.concat(F.lit("["), "line", F.lit(f',{{"{_END}":""}}]'))
    both = _parsed_once(lines, "_both", F.from_json(wrapped, "array<map<string,string>>", STRICT_JSON))
    last = F.map_keys(F.get("_both", F.lit(1)))
    is_object = (F.size("_both") == 2) & (F.get(last, F.lit(0)) == _END)
    return _parsed_once(both, "entries", F.when(is_object, F.map_entries(F.get("_both", F.lit(0))))).drop("_both")


def _entries_of(key: str) -> Column:
    return F.filter("entries", lambda entry: entry["key"] == key)


def parse_capture_index(index_lines: DataFrame) -> DataFrame:
    """Typed capture rows from crawl-index JSON lines (``collection``, ``line``).

    Blank lines are skipped. A JSON object gives its seven fields as text, with offset and
    length as BIGINT when they are base-10 integers; ``error`` is NULL, or
    'missing_or_invalid_field', or 'malformed_line' for anything that is not one JSON object.
    Of a repeated key the last value counts.
    """
    lines = index_lines.filter(~F.col("line").rlike(r"^\s*\z"))
    lines = _with_entries(lines.select("collection", "line"))
    is_object = F.col("entries").isNotNull()
    found = {name: _entries_of(name) for name in CAPTURE_FIELDS}
    fields = {name: F.try_element_at(entries, F.lit(-1))["value"] for name, entries in found.items()}
    present = [F.size(entries) > 0 for entries in found.values()]
    offset = _integer_text(fields["offset"])
    length = _integer_text(fields["length"])
    all_present = present[0]
    for p in present[1:]:
        all_present = all_present & p
    error = (
        F.when(~is_object, F.lit("malformed_line"))
        .when(all_present & offset.isNotNull() & length.isNotNull(), F.lit(None).cast("string"))
        .otherwise(F.lit("missing_or_invalid_field"))
    )
    return lines.select(
        "collection",
        fields["url"].alias("url"),
        fields["timestamp"].alias("timestamp"),
        fields["filename"].alias("filename"),
        offset.alias("offset"),
        length.alias("length"),
        fields["digest"].alias("digest"),
        fields["status"].alias("status"),
        error.alias("error"),
    )


# ---------------------------------------------------------------- URL patterns

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*://"


def _split_url(url: Column) -> tuple[Column, Column]:
    """(host lower-cased without 'www.', rest of the URL) with the scheme removed."""
    bare = F.regexp_replace(url, _SCHEME, "")
    host = F.regexp_extract(bare, r"^([^/?#]*)", 1)
    rest = F.substring(bare, F.length(host) + 1, 1 << 30)
    host = F.regexp_replace(F.lower(host), r"^www\.", "")
    return host, rest


@dataclass(frozen=True)
class UrlPattern:
    """A capture URL pattern: optional '*.' host prefix and optional trailing '*'."""

    host: str
    rest: str
    any_subdomain: bool
    prefix: bool

    @classmethod
    def parse(cls, pattern: str) -> UrlPattern:
        import re

        bare = re.sub(_SCHEME, "", pattern)
        m = re.match(r"^([^/?#]*)(.*)$", bare, re.S)
        host, rest = m.group(1).lower(), m.group(2)
        prefix = False
        if rest.endswith("*"):
            rest, prefix = rest[:-1], True
        elif not rest and host.endswith("*"):
            host, prefix = host[:-1], True
        any_subdomain = host.startswith("*.")
        if any_subdomain:
            host = host[2:]
        if host.startswith("www."):
            host = host[4:]
        return cls(host, rest, any_subdomain, prefix)

    def matches(self, url: Column) -> Column:
        host, rest = _split_url(url)
        host_ok = host == F.lit(self.host)
        if self.any_subdomain:
            host_ok = host_ok | host.endswith("." + self.host)
        rest_ok = rest.startswith(self.rest) if self.prefix else (rest == F.lit(self.rest))
        return host_ok & rest_ok


def normalized_url(url: Column) -> Column:
    host, rest = _split_url(url)
    return F.concat(host, rest)


def matching_captures(captures: DataFrame, url_pattern: str, collection: str) -> DataFrame:
    """All successful captures of one collection that match ``url_pattern``."""
    return captures.filter(
        F.col("error").isNull()
        & (F.col("collection") == collection)
        & (F.col("status") == "200")
        & UrlPattern.parse(url_pattern).matches(F.col("url"))
    )


def select_captures(captures: DataFrame, url_pattern: str, collection: str, limit: int = 10) -> DataFrame:
    """Up to ``limit`` successful captures of one collection matching ``url_pattern``, in
    normalized URL, timestamp and offset order."""
    return (
        matching_captures(captures, url_pattern, collection)
        .withColumn("_key", normalized_url(F.col("url")))
        .orderBy("_key", "timestamp", "offset")
        .limit(limit)
        .select(*CAPTURE_COLUMNS)
    )


def site_captures(captures: DataFrame, merchants: DataFrame) -> DataFrame:
    """Successful captures of merchants' sites (collection, domain and the capture), repeats kept.

    A capture belongs to each listed domain that its host equals or lies under. Hosts are split
    into their suffixes, so all sites are looked up in all crawls by one join on equality.
    """
    return (
        captures.filter(F.col("error").isNull() & (F.col("status") == "200"))
        .withColumn("domain", F.explode(host_suffixes(url_host("url"))))
        .join(bounded_broadcast(site_domains(merchants), bound_by=merchants), "domain", "left_semi")
        .select("collection", "domain", *SITE_CAPTURE_FIELDS)
    )


def site_domains(merchants: DataFrame) -> DataFrame:
    """Distinct normalized domains of merchants; blank ones are left out."""
    return merchants.select(normalize_domain("domain").alias("domain")).filter(F.col("domain") != "").distinct()


def failed_lookups(collections: DataFrame, merchants: DataFrame, found: DataFrame) -> DataFrame:
    """(collection, domain, error) of the sites without a capture in a crawl."""
    # The crawls form one row; every site has an outcome in each.
    crawls = collections.agg(F.collect_set("collection").alias("collections"))
    asked = site_domains(merchants).crossJoin(F.broadcast(crawls)).select(F.explode("collections").alias("collection"), "domain")
    missing = asked.join(found.select("collection", "domain").distinct(), ["collection", "domain"], "left_anti")
    return missing.withColumn("error", F.concat(F.lit("no successful capture of "), "domain", F.lit(" in "), "collection"))


# ---------------------------------------------------------------- archive records

# Captures up to this number (some 200 bytes each) are brought to the archives.
BROADCAST_CAPTURES = 500_000


def fetch_archive_records(captures: DataFrame, warc_files: DataFrame) -> DataFrame:
    """Each usable capture with ``record`` (its decompressed byte range) and ``error``
    ('missing_file', 'range_out_of_bounds' or 'bad_gzip'); other capture columns pass
    through.

    The captures of a file travel to it as one list, and only the slices leave it: archives are
    not moved as long as the captures fit a broadcast. Beyond that, store ``warc_files`` bucketed
    by file name. The Python step sees slices only.
    """
    usable = captures.filter(F.col("error").isNull()).drop("error")
    columns = usable.columns
    ranges = usable.groupBy(F.col("filename").alias("_file")).agg(F.collect_list(F.struct(*columns)).alias("_ranges"))
    held = warc_files.select(F.col("filename").alias("_file"), F.col("content").alias("_content")).join(
        bounded_broadcast(ranges, BROADCAST_CAPTURES, bound_by=usable), "_file"
    )
    size = F.octet_length("_content")
    in_range = (F.col("offset") >= 0) & (F.col("length") >= 0) & (F.try_add("offset", "length") <= size)
    sliced = held.select("_content", F.inline("_ranges")).select(
        *columns,
        F.when(~in_range, F.lit("range_out_of_bounds")).alias("_range_error"),
        F.when(in_range, F.substring(F.col("_content"), F.col("offset") + 1, F.col("length"))).alias("_slice"),
    )
    decoded = sliced.withColumn("record", F.when(F.col("_slice").isNotNull(), gunzip(F.col("_slice"))))
    error = F.coalesce(F.col("_range_error"), F.when(F.col("record").isNull(), F.lit("bad_gzip")))
    fetched = decoded.withColumn("error", error).drop("_range_error", "_slice")
    names = warc_files.select("filename").filter(F.col("filename").isNotNull())
    lost = usable.join(names, "filename", "left_anti").select(
        *columns, F.lit(None).cast("binary").alias("record"), F.lit("missing_file").alias("error")
    )
    return fetched.unionByName(lost)


def archive_pages(records: DataFrame) -> DataFrame:
    """Records to pages: ``html`` (the body after the archive and HTTP headers, decoded as
    UTF-8 with U+FFFD for invalid bytes) and ``html_bytes``; other columns pass through."""
    with_record = records.filter(F.col("record").isNotNull())
    return with_record.withColumn("_page", record_page(F.col("record"))).withColumns(
        {"html": F.col("_page.html"), "html_bytes": F.col("_page.html_bytes")}
    ).drop("_page")


def capture_pages(pages: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Archive pages of successful captures as web-page rows (source_url, crawl_id,
    observed_at, html, source_digest), after the ``carried`` columns."""
    return pages.filter(F.col("status") == "200").select(
        *carried,
        F.col("url").alias("source_url"),
        F.col("collection").alias("crawl_id"),
        parse_utc_digits(F.col("timestamp")).alias("observed_at"),
        "html",
        F.col("digest").alias("source_digest"),
    )
