"""Plain single-process versions of page extraction and archive reading, as expected values.

They state the rules directly, without regard to speed: pages are turned into a list of markup
events, JSON values into lists of nodes, and offer checks are a table of conditions.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from itertools import islice, takewhile

SOURCE_URL, CRAWL, NAME, BRAND, PRICE, CURRENCY = 0, 1, 3, 4, 7, 8
BROKEN = {
    "missing_source_url": lambda offer: not offer[SOURCE_URL],
    "missing_crawl_id": lambda offer: not offer[CRAWL],
    "missing_name": lambda offer: not offer[NAME],
    "missing_price": lambda offer: offer[PRICE] is None,
    "negative_price": lambda offer: (offer[PRICE] or 0) < 0,
    "invalid_currency": lambda offer: len(offer[CURRENCY] or "") != 3 or not offer[CURRENCY].isupper(),
}
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


class _Events(HTMLParser):
    """Everything the tokenizer reports, in page order, as (kind, tag or text, attributes)."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=False)
        self.log: list[tuple] = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.log.append(("open", tag, dict(attrs)))

    def handle_endtag(self, tag):
        self.log.append(("close", tag, {}))

    def handle_data(self, data):
        self.log.append(("text", data, {}))


def blocks_of(html: str) -> list[str]:
    """Contents of the closed JSON-LD scripts."""
    log = _Events(html).log
    blocks = []
    for at, (kind, tag, attributes) in enumerate(log):
        if (kind, tag) == ("open", "script") and (attributes.get("type") or "").lower() == "application/ld+json":
            texts = [text for _, text, _ in takewhile(lambda event: event[0] == "text", islice(log, at + 1, None))]
            if log[at + 1 + len(texts) :][:1] == [("close", "script", {})]:
                blocks.append("".join(texts))
    return blocks


def _strict(block: str):
    """The block's JSON value, or None if it isn't JSON; NaN and infinities aren't."""
    unknown = []
    try:
        value = json.loads(block, parse_constant=unknown.append)
    except ValueError:
        return None
    return None if unknown else value


def _flat(value) -> list[dict]:
    if isinstance(value, dict):
        return _flat(value.get("@graph")) + [value]
    return sum(map(_flat, value), []) if isinstance(value, list) else []


def product_nodes(html: str) -> list[dict]:
    nodes = _flat([_strict(block) for block in blocks_of(html)])
    kinds = [node.get("@type") for node in nodes]
    named = [{k.lower() for k in (kind if isinstance(kind, list) else [kind]) if isinstance(k, str)} for kind in kinds]
    return [node for node, names in zip(nodes, named) if "product" in names]


def read_text(value) -> str | None:
    match value:
        case {"name": inner} if not isinstance(inner, dict):
            return read_text(inner)
        case str():
            return value.strip() or None
        case None | {}:
            return json.dumps(value["name"]) if value and value.get("name") else None
        case _:
            return json.dumps(value)


def read_code(value) -> str | None:
    return (read_text(value) or "").upper() or None


def read_amount(value) -> Decimal | None:
    digits = str(value).strip() if isinstance(value, (str, int, float)) and not isinstance(value, bool) else ""
    return Decimal(digits).quantize(Decimal("0.0001"), ROUND_HALF_UP) if NUMBER.fullmatch(digits) else None


# Each output column after the page's own: where it stands (in the product or in its offer), the
# fields it comes from, best first, and how they are read.
OFFER_FIELDS = {
    "name": ("product", ["name"], read_text),
    "brand": ("product", ["brand"], read_text),
    "sku": ("product", ["sku"], read_text),
    "gtin": ("product", ["gtin13", "gtin"], read_text),
    "price": ("offer", ["price", "lowPrice"], read_amount),
    "currency": ("offer", ["priceCurrency"], read_code),
    "availability": ("offer", ["availability"], read_text),
    "seller": ("offer", ["seller"], read_text),
}


def offers_of(source_url, crawl_id, observed_at, html) -> list[tuple]:
    """Offer rows of a page, by the table above. A product without offers has one empty offer."""
    sources = []
    for product in product_nodes(html or ""):
        given = product.get("offers") or {}
        sources += [{"product": product, "offer": o} for o in (given if isinstance(given, list) else [given]) if isinstance(o, dict)]

    def column(source: dict, place: str, fields: list[str], read):
        *better, last = fields
        chosen = [f for f in better if source[place].get(f)] or [last]
        return read(source[place].get(chosen[0]))

    return [(source_url, crawl_id, observed_at, *(column(s, *rule) for rule in OFFER_FIELDS.values())) for s in sources]


def local_reasons(offer: tuple) -> list[str]:
    return [reason for reason, applies in BROKEN.items() if applies(offer)]


def run_metrics(pages: list[tuple], candidates: list[tuple]) -> tuple:
    reasons = Counter(reason for offer in candidates for reason in local_reasons(offer))
    valid = [offer for offer in candidates if not local_reasons(offer)]
    return (
        len(pages),
        sum(len(html.encode()) for _, _, _, html, *_ in pages),
        len(candidates),
        len(valid),
        len(candidates) - len(valid),
        ",".join(f"{reason}={n}" for reason, n in sorted(reasons.items())),
        round(len(valid) / max(len(candidates), 1), 4),
        len({offer[BRAND] for offer in valid} - {None}),
        ",".join(sorted({offer[CURRENCY] for offer in valid})),
    )


def gunzip_member(data: bytes) -> bytes | None:
    """The content, if the data are exactly one whole gzip member."""
    member = zlib.decompressobj(31)
    try:
        content = member.decompress(data)
    except zlib.error:
        return None
    return content if member.eof and not member.unused_data else None


def body_of(record: bytes) -> bytes:
    """What follows the archive's and the server's headers."""
    return (record.split(b"\r\n\r\n", 2) + [b"", b""])[2]
