"""tickerflow: Spark-native analytics for hourly market-quote snapshots.

The library ingests listing pages fetched from a market API, validates them into a
typed price history, keeps each coin's last observation per day, derives valuation
metrics and size and movement categories, ranks leaderboards, runs data-quality
checks and produces report and dashboard datasets. Every operator is a plain
DataFrame -> DataFrame function; I/O sits in ``tickerflow.sources`` and the composed
jobs in ``tickerflow.plans`` and ``tickerflow.streaming``.
"""

__version__ = "0.1.0"
