"""Landed JSON lines hold every readable element of the pages."""

from tickerflow.plans import ingest

from .helpers import rows_of


def test_landing_equals_the_elements(spark, sf0001):
    elements = ingest.read_raw_pages(spark, sf0001).where("NOT corrupt").select("batch_id", "request_id", "pos", "payload")
    landed = ingest.land_raw_lines(spark, sf0001)
    assert landed.count() > 0 and rows_of(landed) == rows_of(elements)
