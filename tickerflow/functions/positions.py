"""Net positions of a positioning report: long minus short, NULL if either is NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMERCIAL_SPREAD = "comm_spread"
# The stored column keeps the historical spelling so existing tables still match.
NONCOMMERCIAL_SPREAD = "non_comm_spred"


def commercial_spread() -> Column:
    return F.col("comm_positions_long_all") - F.col("comm_positions_short_all")


def noncommercial_spread() -> Column:
    return F.col("noncomm_positions_long_all") - F.col("noncomm_positions_short_all")
