"""Missing-value handling: NaN markers become SQL NULL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def column(name: str) -> Column:
    """A reference to the column called ``name`` exactly, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column | str) -> Column:
    """The value, or NULL where it is NaN."""
    col = column(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True where the float value is NULL or NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | F.isnan(col)


def normalize_nans(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NaN with NULL in the given float columns (all float columns by default).

    SQL stores have no NaN, and NULL is what every other missing value already is.
    Column order and all other values are unchanged.
    """
    if columns is None:
        columns = [
            f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
        ]
    wanted = set(columns)
    return df.select(
        *[nan_to_null(name).alias(name) if name in wanted else column(name) for name in df.columns]
    )
