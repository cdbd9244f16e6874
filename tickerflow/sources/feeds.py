"""Provider responses: classification, quarantine and typed records.

Every fetch attempt is kept as a raw response row (``feed_responses``). A response
is parsed once: its payload must be a JSON array of objects. Records are read as
string maps first and then cast field by field, so a number sent as a string is
still read as that number, and one bad field nulls only itself — never the whole
record or response.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tickerflow.functions.dates import report_timestamp, text_date

# The payload is wrapped as {"v": <payload>, "<its hash>": 0} before parsing. Only if
# it is one JSON value are these the keys of the whole: text after the value breaks the
# document or adds a key.
_WRAPPED = StructType([StructField("v", ArrayType(MapType(StringType(), StringType())))])
_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

PARSED, EMPTY, MALFORMED, ERROR = "parsed", "empty", "malformed", "error"
UNUSABLE = (MALFORMED, ERROR)


def payload_records(payload: Column | str) -> Column:
    """The payload's array of records as string maps; NULL unless it is a JSON array
    of objects (an element that is not an object makes the array unusable)."""
    text = F.col(payload) if isinstance(payload, str) else payload
    seal = F.md5(text)
    wrapped = F.concat(F.lit('{"v":'), text, F.lit(',"'), seal, F.lit('":0}'))
    whole = F.json_object_keys(wrapped) == F.array(F.lit("v"), seal)
    records = F.from_json(wrapped, _WRAPPED, _STRICT_JSON).getField("v")
    return F.when(whole & ~F.exists(records, lambda r: r.isNull()), records)


def classify(responses: DataFrame) -> DataFrame:
    """Adds ``_records`` (parsed payload), ``state`` and ``records`` (element count).

    state: 'error' when the status is not 200 or there is no payload; else
    'malformed' when the payload is not a JSON array of objects; else 'empty' or
    'parsed'. records counts array elements for 'parsed' and 'empty' only.
    """
    ok = (F.col("http_status") == 200) & F.col("payload").isNotNull()
    with_records = responses.withColumn("_records", F.when(ok, payload_records("payload")))
    state = (
        F.when(~ok | ok.isNull(), F.lit(ERROR))
        .when(F.col("_records").isNull(), F.lit(MALFORMED))
        .when(F.size("_records") == 0, F.lit(EMPTY))
        .otherwise(F.lit(PARSED))
    )
    return with_records.withColumn("state", state).withColumn(
        "records", F.when(F.col("state").isin(PARSED, EMPTY), F.size("_records")).cast("int")
    )


def response_states(classified: DataFrame) -> DataFrame:
    """(response_id, dataset, request_key, http_status, state, records) per response."""
    return classified.select(
        "response_id", "dataset", "request_key", "http_status", "state", "records"
    )


def quarantined(classified: DataFrame) -> DataFrame:
    """Unusable responses ('error' and 'malformed'), original columns plus state."""
    return classified.filter(F.col("state").isin(*UNUSABLE)).drop("_records", "records")


@dataclass(frozen=True)
class RecordSpec:
    """How one dataset's records become typed rows: key name and (source, name, type) fields."""

    dataset: str
    key: str
    fields: tuple[tuple[str, str, str], ...]


def _whole_number(value: Column) -> Column:
    """The text as a bigint, also if written like 123.0 or 1e3; NULL if it has a fraction."""
    number = value.try_cast("decimal(38,18)")
    return F.coalesce(
        value.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint"))
    )


def _typed(value: Column, type_name: str) -> Column:
    if type_name == "string":
        return value
    if type_name == "date":
        return text_date(value, lenient=True)
    if type_name == "timestamp_ntz":
        return report_timestamp(value, lenient=True)
    if type_name == "bigint":
        return _whole_number(value)
    return value.try_cast(type_name)


_PRICE_FIELDS = (
    ("open", "open", "double"),
    ("high", "high", "double"),
    ("low", "low", "double"),
    ("close", "close", "double"),
    ("adjClose", "adj_close", "double"),
)

# Provider field names (camelCase as sent), stored names and types per dataset.
RECORD_SPECS = {
    "stock": RecordSpec(
        "stock", "symbol", (("date", "date", "date"), *_PRICE_FIELDS, ("volume", "volume", "bigint"))
    ),
    "crypto": RecordSpec(
        "crypto",
        "pair",
        (
            ("date", "date", "string"),
            *_PRICE_FIELDS,
            ("volume", "volume", "double"),
            ("vwap", "vwap", "double"),
            ("label", "label", "string"),
        ),
    ),
    "cot": RecordSpec(
        "cot",
        "contract",
        (
            ("date", "date", "string"),
            ("open_interest_all", "open_interest_all", "bigint"),
            ("noncomm_positions_long_all", "noncomm_positions_long_all", "bigint"),
            ("noncomm_positions_short_all", "noncomm_positions_short_all", "bigint"),
            ("comm_positions_long_all", "comm_positions_long_all", "bigint"),
            ("comm_positions_short_all", "comm_positions_short_all", "bigint"),
        ),
    ),
    "income": RecordSpec(
        "income",
        "symbol",
        (
            ("date", "date", "date"),
            ("reportedCurrency", "reported_currency", "string"),
            ("period", "period", "string"),
            ("calendarYear", "calendar_year", "string"),
            ("revenue", "revenue", "bigint"),
            ("netIncome", "net_income", "bigint"),
            ("eps", "eps", "double"),
        ),
    ),
    "news": RecordSpec(
        "news",
        "symbol",
        (
            ("publishedDate", "published_at", "timestamp_ntz"),
            ("title", "title", "string"),
            ("site", "site", "string"),
            ("text", "text", "string"),
            ("url", "url", "string"),
        ),
    ),
}


def typed_records(classified: DataFrame, spec: RecordSpec) -> DataFrame:
    """One row per record of the dataset's parsed responses, fields cast to their types.

    ``pos`` is the record's zero-based position in its response; the key comes
    from the request, not from the record. Records repeated across retried
    responses are all kept.
    """
    rows = classified.filter(
        (F.col("dataset") == spec.dataset) & (F.col("state") == PARSED)
    ).select("response_id", "request_key", F.posexplode("_records").alias("pos", "_rec"))
    return rows.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("request_key").alias(spec.key),
        *[
            _typed(F.col("_rec").getItem(src), type_name).alias(name)
            for src, name, type_name in spec.fields
        ],
    )
