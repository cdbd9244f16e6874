"""Declared schemas of the input tables.

Every reader passes one of these, so no job depends on schema inference and a
changed upstream type fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "binary": BinaryType(),
    "string": StringType(),
    "date": DateType(),
    "double": DoubleType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema(columns: str) -> StructType:
    """A nullable schema from 'name type, name type, ...' with simple type names.

    Parsing here, rather than with Spark's DDL parser, lets the schemas exist
    before any session does.
    """
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

LISTINGS = schema(
    "symbol string, company_name string, exchange string, sector string, "
    "currency string, ipo_date date, is_etf boolean"
)

WATCHLIST = schema("symbol string, added_at timestamp_ntz, note string")

DAILY_BARS = schema(
    "symbol string, date date, open double, high double, low double, close double, "
    "adj_close double, volume bigint, ingested_at timestamp_ntz"
)

CRYPTO_BARS = schema(
    "pair string, date string, open double, high double, low double, close double, "
    "adj_close double, volume double, vwap double, change_percent double, label string"
)

POSITION_COLUMNS = (
    "noncomm_positions_long_all",
    "noncomm_positions_short_all",
    "comm_positions_long_all",
    "comm_positions_short_all",
)

COT_REPORTS = schema(
    "contract string, market_and_exchange_names string, report_date string, "
    "open_interest_all bigint, noncomm_positions_long_all bigint, "
    "noncomm_positions_short_all bigint, noncomm_positions_spread_all bigint, "
    "comm_positions_long_all bigint, comm_positions_short_all bigint, "
    "nonrept_positions_long_all bigint, nonrept_positions_short_all bigint, "
    "fetched_at timestamp_ntz"
)

INCOME_REPORTS = schema(
    "symbol string, date date, period string, calendar_year string, "
    "reported_currency string, filling_date date, accepted_date timestamp_ntz, "
    "revenue bigint, cost_of_revenue bigint, operating_income bigint, "
    "net_income bigint, eps double, weighted_average_shs_out bigint, link string"
)

NEWS_ITEMS = schema(
    "news_id bigint, symbol string, published_at timestamp_ntz, "
    "fetched_at timestamp_ntz, site string, title string, text string, url string"
)

SENTIMENT_HISTORY = schema(
    "symbol string, date date, close double, sentiment double, text string"
)

FEED_RESPONSES = schema(
    "response_id bigint, dataset string, request_key string, "
    "requested_at timestamp_ntz, http_status int, payload string"
)

SENTIMENT_CLASSES = schema("class_id int, label string")

SENTIMENT_MODEL = schema("file_name string, content binary")

TABLES = {
    "listings": LISTINGS,
    "watchlist": WATCHLIST,
    "daily_bars": DAILY_BARS,
    "crypto_bars": CRYPTO_BARS,
    "cot_reports": COT_REPORTS,
    "income_reports": INCOME_REPORTS,
    "news_items": NEWS_ITEMS,
    "sentiment_history": SENTIMENT_HISTORY,
    "feed_responses": FEED_RESPONSES,
    "sentiment_classes": SENTIMENT_CLASSES,
    "sentiment_model": SENTIMENT_MODEL,
}
