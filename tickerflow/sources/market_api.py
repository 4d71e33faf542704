"""Listing pages from the market API as a Spark data source, one input partition per page.

Pages are fetched on executors in parallel. The transport is injectable: the default
performs an HTTP GET (market cap descending, USD, 30 s timeout) and fails on HTTP
errors; tests and replays pass a transport that serves landed pages instead.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Query of one listing page: market cap descending, no sparkline, 1h/24h/7d changes.
LISTING_QUERY = {
    "order": "market_cap_desc",
    "sparkline": "false",
    "price_change_percentage": "1h,24h,7d",
}
TIMEOUT_SECONDS = 30

Transport = Callable[[str, dict, float], tuple[int, str]]


def http_transport(url: str, params: dict, timeout: float) -> tuple[int, str]:
    """GET ``url`` with ``params``; raises on HTTP errors, as the hourly fetch does."""
    with urllib.request.urlopen(f"{url}?{urllib.parse.urlencode(params)}", timeout=timeout) as resp:
        return resp.status, resp.read().decode("utf-8")


class _Page(InputPartition):
    def __init__(self, page: int):
        self.page = page


class MarketPagesReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport):
        self.url = options["url"]
        numbers = options.get("page_numbers")
        listed = None if numbers is None else [int(n) for n in numbers.split(",") if n]
        self.pages = range(1, int(options.get("pages", 1)) + 1) if listed is None else listed
        self.per_page = int(options.get("per_page", 50))
        self.currency = options.get("vs_currency", "usd")
        self.batch_id = options.get("batch_id") or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
        self.transport = transport

    def partitions(self):
        return [_Page(p) for p in self.pages]

    def read(self, partition: _Page) -> Iterator[tuple]:
        params = {**LISTING_QUERY, "vs_currency": self.currency, "per_page": self.per_page, "page": partition.page}
        fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        status, body = self.transport(self.url, params, TIMEOUT_SECONDS)
        if status != 200:
            raise RuntimeError(f"page {partition.page} of {self.url} was answered with HTTP status {status}")
        yield (self.batch_id, fetched_at, partition.page, self.per_page, self.currency, status, body)


class MarketPagesSource(DataSource):
    """``spark.read.format("market_pages").option("url", ...).option("pages", N).load()``.

    Reads pages 1 to N, or only those listed in the option ``page_numbers``, such as ``"3,7"``.
    """

    transport: Transport = staticmethod(http_transport)

    @classmethod
    def name(cls) -> str:
        return "market_pages"

    def schema(self) -> str:
        return ("batch_id string, fetched_at timestamp_ntz, page int, per_page int, vs_currency string, "
                "http_status int, body string")

    def reader(self, schema) -> DataSourceReader:
        return MarketPagesReader(self.options, type(self).transport)


def register(spark, transport: Transport | None = None) -> type[MarketPagesSource]:
    """Register the source; a custom ``transport`` gets its own registered subclass.

    The source's code is shipped to the Python workers with the source itself, so the
    executors need no installed copy of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    source = MarketPagesSource
    if transport is not None:
        source = type("MarketPagesSourceWithTransport", (MarketPagesSource,), {"transport": staticmethod(transport)})
    spark.dataSource.register(source)
    return source
