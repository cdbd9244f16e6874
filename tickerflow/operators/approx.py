"""Approximate per-group summaries with stated error bounds.

Both aggregates keep a fixed-size sketch per group and merge sketches across
partitions, so a group holding a large share of the rows costs no more memory
than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.missing import is_missing


def approx_distinct(df: DataFrame, group: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per ``group`` (HyperLogLog++).

    At ``rsd`` 0.01 the sketch has 2^14 registers: the standard error is 1%, and
    below a few hundred values the estimate switches to linear counting, whose
    error there is well under one value.
    """
    return df.groupBy(group).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias(f"{column}s_est")
    )


def approx_quantiles(
    df: DataFrame,
    group: str,
    column: str,
    quantiles: Sequence[float] = (0.5, 0.95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Per ``group``: exact count of valid (non-NULL, non-NaN) values and their quantiles.

    Quantiles come from a Greenwald-Khanna summary with relative rank error
    ``1 / accuracy``; each returned value is one of the group's values.
    """
    valid = df.filter(~is_missing(column))
    qs = list(quantiles)
    summary = valid.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(column, qs, accuracy).alias("_q"),
    )
    names = [f"p{round(q * 100)}" for q in qs]
    return summary.select(
        group, "n", *[F.col("_q").getItem(i).alias(name) for i, name in enumerate(names)]
    )
