"""Incremental jobs: streamed ingest of fetched pages, and daily and latest-quote tables kept
current while history arrives. Results equal the batch jobs over the same input."""
