"""Jobs over raw provider responses: classify and route them, and read typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerflow.session import fresh_path
from tickerflow.sources import feeds
from tickerflow.sources.stores import FileStore
from tickerflow.sources.tables import read_table


def classified(responses: DataFrame) -> DataFrame:
    """Responses with their parsed payload and state, parsed once and stored.

    The stored table is split by dataset and state, so the quarantine and each dataset's
    records are read from their own part, and the states without any payload.
    """
    spark = responses.sparkSession
    parsed = feeds.classify(responses)
    path = fresh_path(spark, "classified")
    parsed.write.partitionBy("dataset", "state").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path).select(parsed.columns)


def route_responses(parsed: DataFrame, store) -> DataFrame:
    """Write the quarantine and each dataset's typed records; returns the states."""
    store.create(feeds.quarantined(parsed), "quarantine")
    for name, spec in feeds.RECORD_SPECS.items():
        store.create(feeds.typed_records(parsed, spec), f"{name}_records")
    return feeds.response_states(parsed)


def parse_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and record count of every response; unusable ones quarantined, records routed."""
    store = FileStore(spark, fresh_path(spark, "responses"))
    return route_responses(classified(read_table(spark, data_dir, "feed_responses")), store)


def _source(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    parsed = feeds.classify(read_table(spark, data_dir, "feed_responses"))
    return feeds.typed_records(parsed, feeds.RECORD_SPECS[dataset])


def source_stock_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily stock price records of the parsed stock responses."""
    return _source(spark, data_dir, "stock")


def source_crypto_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed crypto price records of the parsed crypto responses."""
    return _source(spark, data_dir, "crypto")


def source_cot_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed positioning records of the parsed report responses."""
    return _source(spark, data_dir, "cot")


def source_income_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed income statement records of the parsed statement responses."""
    return _source(spark, data_dir, "income")


def source_stock_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed news records of the parsed news responses."""
    return _source(spark, data_dir, "news")


# A response is usable when its payload is a JSON array whose elements are all objects.
PARSE_FEED_RESPONSES_SQL = """
SELECT response_id, dataset, request_key, http_status,
  CASE WHEN http_status <> 200 OR payload IS NULL THEN 'error'
       WHEN NOT coalesce(json_valid(payload), false) OR json_type(payload) <> 'ARRAY'
            OR len(list_filter(json_type(payload, '$[*]'), lambda t: t <> 'OBJECT')) > 0
         THEN 'malformed'
       WHEN json_array_length(payload) = 0 THEN 'empty'
       ELSE 'parsed' END AS state,
  CASE WHEN http_status = 200 AND payload IS NOT NULL AND coalesce(json_valid(payload), false)
            AND json_type(payload) = 'ARRAY'
            AND len(list_filter(json_type(payload, '$[*]'), lambda t: t <> 'OBJECT')) = 0
       THEN CAST(json_array_length(payload) AS INTEGER) END AS records
FROM feed_responses
"""


def _records_sql(dataset: str, key: str, fields: str) -> str:
    return f"""
WITH states AS ({PARSE_FEED_RESPONSES_SQL}),
recs AS (
  SELECT f.response_id, f.request_key, CAST(p.pos AS INTEGER) AS pos,
         json_extract(f.payload, '$[' || p.pos || ']') AS r
  FROM feed_responses f JOIN states s USING (response_id),
       (SELECT unnest(range(CAST(s2.records AS BIGINT))) AS pos, s2.response_id AS rid
        FROM states s2 WHERE s2.state = 'parsed') p
  WHERE p.rid = f.response_id AND s.state = 'parsed' AND f.dataset = '{dataset}'
)
SELECT response_id, pos, request_key AS {key}, {fields} FROM recs
"""


def _s(src: str, name: str) -> str:
    return f"json_extract_string(r, '$.{src}') AS {name}"


def _n(src: str, name: str, t: str) -> str:
    return f"TRY_CAST(json_extract_string(r, '$.{src}') AS {t}) AS {name}"


def _d(src: str, name: str) -> str:
    v = f"json_extract_string(r, '$.{src}')"
    return f"CASE WHEN regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({v} AS DATE) END AS {name}"


_PRICES = ", ".join(
    [_n("open", "open", "DOUBLE"), _n("high", "high", "DOUBLE"), _n("low", "low", "DOUBLE"),
     _n("close", "close", "DOUBLE"), _n("adjClose", "adj_close", "DOUBLE")]
)

SOURCE_STOCK_PRICES_SQL = _records_sql(
    "stock", "symbol", f"{_d('date', 'date')}, {_PRICES}, {_n('volume', 'volume', 'BIGINT')}"
)
SOURCE_CRYPTO_PRICES_SQL = _records_sql(
    "crypto", "pair",
    f"{_s('date', 'date')}, {_PRICES}, {_n('volume', 'volume', 'DOUBLE')}, "
    f"{_n('vwap', 'vwap', 'DOUBLE')}, {_s('label', 'label')}",
)
SOURCE_COT_REPORTS_SQL = _records_sql(
    "cot", "contract",
    ", ".join([_s("date", "date")] + [_n(c, c, "BIGINT") for c in (
        "open_interest_all", "noncomm_positions_long_all", "noncomm_positions_short_all",
        "comm_positions_long_all", "comm_positions_short_all")]),
)
SOURCE_INCOME_STATEMENTS_SQL = _records_sql(
    "income", "symbol",
    ", ".join([_d("date", "date"), _s("reportedCurrency", "reported_currency"), _s("period", "period"),
               _s("calendarYear", "calendar_year"), _n("revenue", "revenue", "BIGINT"),
               _n("netIncome", "net_income", "BIGINT"), _n("eps", "eps", "DOUBLE")]),
)
SOURCE_STOCK_NEWS_SQL = _records_sql(
    "news", "symbol",
    ", ".join([
        "CASE WHEN regexp_matches(json_extract_string(r, '$.publishedDate'), "
        "'^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') "
        "THEN TRY_CAST(json_extract_string(r, '$.publishedDate') AS TIMESTAMP) END AS published_at",
        _s("title", "title"), _s("site", "site"), _s("text", "text"), _s("url", "url")]),
)
