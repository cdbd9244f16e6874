"""Reading CSV and JSON-lines extracts with a declared schema.

The options make the formats round-trip exactly: quoted fields may hold commas,
quotes and line breaks; an empty quoted field is an empty string while an empty
unquoted field is NULL; surrounding spaces are kept; timestamps keep
microseconds. :data:`CSV_WRITE_OPTIONS` and :data:`JSON_OPTIONS` are the options writers of
these extracts use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
# Writers quote empty strings so they stay distinct from NULL (an empty unquoted field).
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""', "quoteAll": "false"}
# Readers accept zero to six fractional digits of a second.
_CSV_READ_OPTIONS = {**CSV_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}
JSON_READ_OPTIONS = {**JSON_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}


# Spark reads a quoted empty field as its ``emptyValue`` and then turns any value
# equal to ``nullValue`` into NULL; with both empty, "" would become NULL. Quoted
# empties are therefore read as this marker (private-use code points) and mapped
# back to "" afterwards.
_EMPTY_MARKER = "\ue000\ue001"


def read_csv_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV files with a header line, read with ``schema``; malformed rows fail the scan."""
    raw = (
        spark.read.options(**_CSV_READ_OPTIONS)
        .option("emptyValue", _EMPTY_MARKER)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_json_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """JSON-lines files, one object per row, read with ``schema``; bad lines fail the scan."""
    return spark.read.options(**JSON_READ_OPTIONS).option("mode", "FAILFAST").schema(schema).json(path)
