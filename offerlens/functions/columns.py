"""Column expressions shared by the operators.

All time buckets are computed in UTC from the instant itself, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000

# Python's str.strip() whitespace: Unicode White_Space plus the separators U+001C-U+001F.
_UNICODE_SPACE = r"[\s\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"(?U)^{_UNICODE_SPACE}+|{_UNICODE_SPACE}+$"

# Availability values count as in stock when they end with this token, case-sensitive.
IN_STOCK_SUFFIX = "InStock"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time

def utc_unix_day(ts: str | Column) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding ``ts``."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, as DATE."""
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_day_start(ts: str | Column) -> Column:
    """Timestamp truncated to 00:00 UTC of its day."""
    return F.timestamp_micros(utc_unix_day(ts).cast("long") * F.lit(_MICROS_PER_DAY))


def _monday_unix_day(ts: str | Column) -> Column:
    day = utc_unix_day(ts)
    # 1970-01-01 was a Thursday, so (day + 3) mod 7 counts days since Monday.
    return day - F.pmod(day + F.lit(3), F.lit(7))


def utc_week_start(ts: str | Column) -> Column:
    """Timestamp of Monday 00:00 UTC starting the week of ``ts``."""
    return F.timestamp_micros(_monday_unix_day(ts).cast("long") * F.lit(_MICROS_PER_DAY))


def utc_week_start_date(ts: str | Column) -> Column:
    """Date of the Monday starting the UTC week of ``ts``."""
    return F.date_from_unix_date(_monday_unix_day(ts))


def parse_utc_digits(s: str | Column, pattern: str = "yyyyMMddHHmmss") -> Column:
    """Parse a compact digit timestamp as UTC; NULL when it does not match exactly."""
    return F.try_to_timestamp(F.concat(col(s), F.lit("+0000")), F.lit(pattern + "Z"))


def parse_yyyymmdd(s: str | Column) -> Column:
    """Parse ``yyyyMMdd`` text as a DATE; NULL when invalid."""
    return utc_date(parse_utc_digits(s, "yyyyMMdd"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    diff = F.unix_micros(col(end)) - F.unix_micros(col(start))
    return F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(
        -F.floor(-diff / F.lit(1_000_000))
    ).cast("long")


# ---------------------------------------------------------------- text

def strip_text(c: str | Column) -> Column:
    """Remove surrounding Unicode whitespace (as Python's str.strip); empty becomes NULL."""
    stripped = F.regexp_replace(col(c), _STRIP_PATTERN, "")
    return F.when(stripped != "", stripped)


def strip_unicode(c: str | Column) -> Column:
    """Remove surrounding Unicode whitespace, keeping empty strings."""
    return F.regexp_replace(col(c), _STRIP_PATTERN, "")


def trim_spaces_to_null(c: str | Column) -> Column:
    """Trim U+0020 only from both ends (tabs and line breaks kept); empty becomes NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """Trim surrounding whitespace; blank becomes NULL."""
    return strip_text(c)


def is_blank(c: str | Column) -> Column:
    return col(c).isNull() | (col(c) == "")


def ends_in_stock(c: str | Column) -> Column:
    """True when availability ends with 'InStock' (case-sensitive); NULL for NULL."""
    return col(c).endswith(IN_STOCK_SUFFIX)


def in_stock_flag(c: str | Column) -> Column:
    """1 when in stock, else 0 (NULL availability counts as not in stock)."""
    return F.when(ends_in_stock(c), F.lit(1)).otherwise(F.lit(0))


# ---------------------------------------------------------------- keys

def product_key(gtin: str = "gtin", sku: str = "sku", name: str = "name") -> Column:
    """Product identity used by the marts: first non-NULL of GTIN, SKU and name."""
    return F.coalesce(F.col(gtin), F.col(sku), F.col(name))


def url_host(url: str | Column) -> Column:
    """Lower-case host of a URL without a trailing '.' or a leading 'www.'; NULL if none.

    Taken by pattern: strict URL parsers give no host when a space, a pipe or a stray percent
    sign stands anywhere in the URL.
    """
    host = F.regexp_extract(F.lower(F.trim(col(url))), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return normalize_domain(F.when(host != "", host))


def normalize_domain(domain: str | Column) -> Column:
    """Lower case, trimmed, without a trailing '.' or a leading 'www.'."""
    d = F.lower(F.trim(col(domain)))
    d = F.regexp_replace(d, r"\.$", "")
    return F.regexp_replace(d, r"^www\.", "")


def host_suffixes(host: Column) -> Column:
    """All dot-boundary suffixes of a host: a.b.c -> [a.b.c, b.c, c]."""
    parts = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + 1), "."),
    )


def join_reasons(*conditions: tuple[str, Column]) -> Column:
    """Comma-joined codes of the conditions that hold, in the given order ('' if none)."""
    return F.concat_ws(",", *[F.when(cond, F.lit(code)) for code, cond in conditions])


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as DOUBLE; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))
