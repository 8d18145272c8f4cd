"""Join helpers with a proven bound on what is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup sides up to this many rows are shipped to every executor; larger ones shuffle.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound_by: DataFrame | None = None
) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows.

    ``bound_by`` may name the table ``df`` was reduced from (filters, projections, distinct
    or grouping never add rows); counting that table is then enough and is cheap for a
    plain scan. The check reads at most ``max_rows + 1`` rows. Beyond the bound the side is
    returned unmarked and Spark plans a shuffle join (AQE may still pick a broadcast at
    runtime from measured sizes).
    """
    if df.isStreaming:
        return df
    n = (df if bound_by is None else bound_by).limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
