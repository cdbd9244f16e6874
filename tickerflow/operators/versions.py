"""Latest-version selection: one winning row per key under a stated total order.

Used for daily-bar corrections, report revisions, statement restatements and
repeated news articles. Keys are fine-grained (symbol and date, article id), so
each window partition holds only the versions of one key; with the rank filter,
Spark keeps only the best row per key and input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.functions.missing import nan_to_null


def winners(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group in ``order``; columns unchanged."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") <= 1)
        .drop("_rank")
    )


def latest_first(column: str) -> Column:
    return F.col(column).desc_nulls_last()


def largest_first(column: str) -> Column:
    """Descending with NULL and NaN last."""
    return nan_to_null(column).desc_nulls_last()


def smallest_first(column: str) -> Column:
    """Ascending with NULL first."""
    return F.col(column).asc_nulls_first()


def bar_order() -> list[Column]:
    """Daily bars: latest ingested, then larger close, adj_close, open, high, low, volume."""
    return [
        latest_first("ingested_at"),
        *[largest_first(c) for c in ("close", "adj_close", "open", "high", "low")],
        F.col("volume").desc_nulls_last(),
    ]


def income_order() -> list[Column]:
    """Statements: latest accepted, then larger figures (NULL and NaN last), then link."""
    return [
        latest_first("accepted_date"),
        *[
            F.col(c).desc_nulls_last()
            for c in ("revenue", "net_income", "operating_income", "cost_of_revenue")
        ],
        largest_first("eps"),
        smallest_first("link"),
    ]


# Position columns of a report in the order used to break ties between revisions.
REPORT_TIE_COLUMNS = (
    "open_interest_all",
    "noncomm_positions_long_all",
    "noncomm_positions_short_all",
    "noncomm_positions_spread_all",
    "comm_positions_long_all",
    "comm_positions_short_all",
    "nonrept_positions_long_all",
    "nonrept_positions_short_all",
)


def report_order() -> list[Column]:
    """Report revisions: latest fetched, then larger positions, then report_date text."""
    return [
        latest_first("fetched_at"),
        *[F.col(c).desc_nulls_last() for c in REPORT_TIE_COLUMNS],
        smallest_first("report_date"),
    ]


def first_fetched_order() -> list[Column]:
    """Repeated articles: earliest fetched, then every other column ascending, NULL first."""
    return [
        F.col("fetched_at").asc_nulls_first(),
        *[smallest_first(c) for c in ("published_at", "symbol", "site", "title", "text", "url")],
    ]
