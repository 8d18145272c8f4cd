"""Event feed sources: update manifests and zipped event exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPORT_SUFFIX = ".export.CSV.zip"


def _tokens(line: Column) -> Column:
    return F.filter(F.split(line, r"\s+"), lambda t: t != "")


def select_event_exports(manifests: DataFrame) -> DataFrame:
    """Per manifest fetch, the event export it announces: the first line whose last token
    ends with '.export.CSV.zip'; export_url, export_file, md5 (second token), or the error
    'no_event_export'."""
    lines = F.split(F.col("body"), r"\r\n|\r|\n")
    tokenized = F.transform(lines, _tokens)
    chosen = F.get(
        F.filter(tokenized, lambda ts: F.coalesce(F.try_element_at(ts, F.lit(-1)).endswith(EXPORT_SUFFIX), F.lit(False))),
        0,
    )
    url = F.try_element_at(chosen, F.lit(-1))
    return manifests.select(
        "fetch_id",
        "fetched_at",
        url.alias("export_url"),
        F.substring_index(url, "/", -1).alias("export_file"),
        F.get(chosen, 1).alias("md5"),
        F.when(chosen.isNull(), F.lit("no_event_export")).alias("error"),
    )
