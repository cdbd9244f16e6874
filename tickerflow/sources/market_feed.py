"""A Spark data source that fetches provider responses: ``format("market_feed")``.

Each request (one key, or a batch of tickers for news) is one input partition,
so fetching runs on executors in parallel instead of in a driver loop. Every
attempt becomes one row shaped like the ``feed_responses`` table — including
throttled and failed attempts, which are retried with exponential backoff — and
:mod:`tickerflow.sources.feeds` turns those rows into typed records.

Transports:

* ``files`` (offline): the response of key K of dataset D is the file
  ``<folder>/<D>/<K>.json``; a missing file answers 404.
* ``http``: GET ``url`` with ``{key}``, ``{start}``, ``{end}``, ``{limit}``,
  ``{period}`` and ``{apikey}`` filled in; the API key is read on the executor
  from the environment variable named by ``api_key_env``.

Example::

    spark.dataSource.register(MarketFeedSource)
    raw = (spark.read.format("market_feed")
           .option("dataset", "stock").option("keys", "AAPL,MSFT")
           .option("transport", "files").option("folder", "/shared/recorded")
           .load())

``readStream`` with the same options fetches without end. Its offset is the time up to
which data has been asked for, from the option ``start`` on, and each batch asks for what
came since. A request that stays refused fails its batch, which a restart repeats with the
same span of time, so that no span is skipped.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from tickerflow.schemas import FEED_RESPONSES

RETRY_STATUSES = {429, 500, 502, 503, 504}


@dataclass
class FeedRequest(InputPartition):
    """One request: the dataset and the key (or comma-joined keys) asked for.

    ``start`` and ``end`` bound the time asked for, if the reader divides it.
    """

    dataset: str
    key: str
    start: str | None = None
    end: str | None = None


def response_id(dataset: str, key: str, requested_at: dt.datetime, attempt: int) -> int:
    """A stable 63-bit id of one attempt."""
    text = f"{dataset}|{key}|{requested_at.isoformat()}|{attempt}".encode()
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big") >> 1


def request_url(options: dict[str, str], key: str) -> str:
    """The HTTP request of one key: the ``url`` template with its fields filled in.

    The key is percent-encoded (commas kept, for ticker lists); the API key comes
    from the environment variable named by ``api_key_env``, never from options.
    """
    fields = {
        "key": urllib.parse.quote(key, safe=","),
        "start": options.get("start", ""),
        "end": options.get("end", ""),
        "limit": options.get("limit", ""),
        "period": options.get("period", ""),
        "apikey": urllib.parse.quote(os.environ.get(options.get("api_key_env", ""), ""), safe=""),
    }
    return options["url"].format(**fields)


def fetch_file(folder: str, dataset: str, key: str) -> tuple[int, str | None]:
    path = os.path.join(folder, dataset, f"{key}.json")
    if not os.path.exists(path):
        return 404, json.dumps({"Error Message": f"no recorded response for {key}"})
    with open(path, encoding="utf-8") as f:
        return 200, f.read()


def fetch_http(url: str, timeout: float) -> tuple[int, str | None]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body
    except (urllib.error.URLError, TimeoutError):
        return 503, None


class MarketFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.dataset = options["dataset"]
        keys = [k for k in options.get("keys", "").split(",") if k]
        per_request = int(options.get("keys_per_request", "1"))
        self.requests = [
            ",".join(keys[i : i + per_request]) for i in range(0, len(keys), per_request)
        ]

    def partitions(self):
        return [FeedRequest(self.dataset, key) for key in self.requests]

    def _fetch(self, request: FeedRequest) -> tuple[int, str | None]:
        o, key = dict(self.options), request.key
        if request.start is not None:
            o |= {"start": request.start, "end": request.end}
        if o.get("transport", "files") == "files":
            return fetch_file(o["folder"], self.dataset, key)
        return fetch_http(request_url(o, key), float(o.get("timeout_seconds", "30")))

    def read(self, partition: FeedRequest):
        attempts = int(self.options.get("max_attempts", "4"))
        backoff = float(self.options.get("backoff_seconds", "1"))
        for attempt in range(attempts):
            requested_at = dt.datetime.now().replace(tzinfo=None)
            status, payload = self._fetch(partition)
            yield (
                response_id(partition.dataset, partition.key, requested_at, attempt),
                partition.dataset,
                partition.key,
                requested_at,
                status,
                payload,
            )
            if status not in RETRY_STATUSES or attempt == attempts - 1:
                return
            time.sleep(backoff * (2**attempt))


class MarketFeedStreamReader(DataSourceStreamReader):
    """Asks every key for the time since the last batch (see the module docstring)."""

    def __init__(self, options: dict[str, str]):
        self.options = options
        self.reader = MarketFeedReader(options)

    def initialOffset(self) -> dict:
        return {"until": self.options["start"]}

    def latestOffset(self) -> dict:
        """Now, in whole steps of ``interval_seconds``; or the option ``end``."""
        if "end" in self.options:
            return {"until": self.options["end"]}
        step = int(self.options.get("interval_seconds", "60"))
        now = int(time.time()) // step * step
        return {"until": dt.datetime.fromtimestamp(now, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")}

    def partitions(self, start: dict, end: dict):
        return [
            FeedRequest(r.dataset, r.key, start["until"], end["until"]) for r in self.reader.partitions()
        ]

    def read(self, partition: FeedRequest):
        status = None
        for answer in self.reader.read(partition):
            status = answer[4]
            yield answer
        if status in RETRY_STATUSES:
            raise RuntimeError(f"{partition.dataset} {partition.key}: refused with status {status}")


class MarketFeedSource(DataSource):
    """Provider responses, one row per request attempt (see the module docstring)."""

    @classmethod
    def name(cls) -> str:
        return "market_feed"

    def schema(self):
        return FEED_RESPONSES

    def reader(self, schema):
        return MarketFeedReader(self.options)

    def streamReader(self, schema):
        return MarketFeedStreamReader(self.options)
