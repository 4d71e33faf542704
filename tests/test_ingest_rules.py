"""Ingest rules on small made-up listing pages (the coins and values are invented for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickerflow.operators import ingest as I
from tickerflow.plans.ingest import ingest_pages, write_run_reports
from tickerflow.schemas import API_PAGE_SCHEMA
from tickerflow.sources.history_store import read_history_store, read_quarantine

BASE = {
    "id": "alpha", "symbol": "alp", "name": "Alpha", "image": "x", "current_price": 50.0, "market_cap": 50000,
    "market_cap_rank": 3, "total_volume": 1000.0, "price_change_24h": 2.5, "price_change_percentage_24h": 5.2632,
    "price_change_percentage_7d_in_currency": -1.5, "circulating_supply": 1000.0, "total_supply": 2000.0,
    "ath": 200.0, "ath_date": "2023-03-01T00:00:00.000Z", "atl": 10.0, "atl_date": "2020-01-01T00:00:00.000Z",
    "last_updated": "2024-01-01T09:59:00.000Z",
}


def rec(**changes):
    out = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            out.pop(k)
        else:
            out[k] = v
    return out


def pages_df(spark, bodies, batch="20240101_100000", status=200):
    rows = [(i + 1, batch, dt.datetime(2024, 1, 1, 10), i + 1, 50, "usd", status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, API_PAGE_SCHEMA)


def classify_one(spark, record):
    body = json.dumps([record])
    return I.classify_elements(I.page_elements(pages_df(spark, [body]))).collect()[0]


@pytest.mark.parametrize("value", [0, "", False, None, 0.0, [], {}])
def test_falsy_price_is_null_and_kept(spark, value):
    r = classify_one(spark, rec(current_price=value))
    assert r["current_price"] is None and r["reason"] is None


def test_text_zero_price_converts(spark):
    r = classify_one(spark, rec(current_price="0"))
    assert r["current_price"] == 0.0 and r["reason"] is None


@pytest.mark.parametrize("value,expected,reason", [(1.9, 1, None), ("1.9", None, "bad_number"), ("7", 7, None),
                                                   (-1.9, -1, None), (1e30, None, "overflow")])
def test_integer_fields_truncate(spark, value, expected, reason):
    r = classify_one(spark, rec(market_cap=value))
    assert r["market_cap"] == expected and r["reason"] == reason


@pytest.mark.parametrize("value", ["oops", True, "nan", "Infinity", "1_000", "1.5d", [1], {"a": 1}])
def test_unconvertible_numbers_reject(spark, value):
    r = classify_one(spark, rec(total_volume=value))
    assert r["reason"] == "bad_number" and r["bad_field"] == "total_volume"


def test_missing_keys_and_optional_seven_day(spark):
    assert classify_one(spark, rec(ath=...))["missing_key"] == "ath"
    r = classify_one(spark, rec(price_change_percentage_7d_in_currency=...))
    assert r["reason"] is None and r["price_change_percentage_7d"] is None


def test_identity_and_length_rules(spark):
    assert classify_one(spark, rec(symbol=None))["reason"] == "null_identity"
    assert classify_one(spark, rec(symbol=5))["reason"] == "null_identity"
    assert classify_one(spark, rec(symbol="abcdefghijk"))["reason"] == "too_long"
    assert classify_one(spark, rec(symbol="abcdefghij"))["symbol"] == "ABCDEFGHIJ"
    assert classify_one(spark, rec(price_change_percentage_24h=1000000))["reason"] == "overflow"


def test_non_objects_and_bad_bodies(spark):
    pages = pages_df(spark, [json.dumps([rec(), 5, "x"]), "[1, 2", "[]"])
    pages = pages.unionByName(pages)  # every page landed twice
    classified = I.distinct_records(I.classify_elements(I.page_entries(pages, with_unreadable=True)))
    q = I.ingest_quarantine(classified).collect()
    reasons = sorted((r["request_id"], r["pos"] if r["pos"] is not None else -1, r["reason"]) for r in q)
    assert reasons == [(1, 1, "not_object"), (1, 2, "not_object"), (2, -1, "bad_body")]


def test_split_counts_add_up(spark, sf001):
    from tickerflow.sources.tables import read_api_pages

    classified = I.classify_elements(I.page_elements(read_api_pages(spark, sf001)))
    split = I.split_malformed(classified)
    objects = classified.where("is_object").count()
    assert split.where("accepted").count() + split.where("not accepted").count() == objects


def test_ingest_replay_changes_nothing(spark, tmp_path):
    bodies = [json.dumps([rec(), rec(id="beta", symbol="bet", name="Beta", current_price=4e-9)]),
              json.dumps([rec(id="gamma", symbol="gam", name="Gamma", last_updated="2024-01-01T10:00:00+02:00")])]
    pages = pages_df(spark, bodies)
    for _ in range(2):
        ingest_pages(pages, str(tmp_path / "h"), str(tmp_path / "q")).collect()
    rows = read_history_store(spark, str(tmp_path / "h")).orderBy("id").collect()
    assert [r["coin_id"] for r in rows] == ["alpha", "beta", "gamma"]
    assert rows[1]["current_price"] == 0  # 4e-9 rounds to 0 at 8 places
    assert rows[2]["last_updated"] == dt.datetime(2024, 1, 1, 10, 0)  # the offset is dropped, not applied
    assert rows[0]["id"] < rows[1]["id"] < rows[2]["id"]
    assert {r["extraction_timestamp"] for r in rows} == {dt.datetime(2024, 1, 1, 10, 0, 0)}


def test_market_page_source_with_replay_transport(spark):
    from tickerflow.sources.market_api import register

    served = {1: json.dumps([rec()]), 2: "[]"}

    def transport(url, params, timeout):
        assert params["order"] == "market_cap_desc" and timeout == 30
        return 200, served[params["page"]]

    register(spark, transport)
    df = spark.read.format("market_pages").option("url", "file:///made-up").option("pages", 2).option(
        "batch_id", "20240101_100000").load()
    out = sorted((r["page"], r["body"]) for r in df.collect())
    assert out == [(1, served[1]), (2, "[]")]
    chosen = spark.read.format("market_pages").option("url", "file:///made-up").option("page_numbers", "2").load()
    assert [(r["page"], r["body"]) for r in chosen.collect()] == [(2, "[]")]


def test_pages_of_one_batch_ingested_separately_merge(spark, tmp_path):
    page1 = pages_df(spark, [json.dumps([rec(), rec(id="beta", symbol="bet", name="Beta")])])
    page2 = pages_df(spark, [json.dumps([rec(id="gamma", symbol="gam", name="Gamma")])]).selectExpr(
        "request_id + 10 AS request_id", "batch_id", "fetched_at", "2 AS page", "per_page", "vs_currency",
        "http_status", "body")
    h, q = str(tmp_path / "h"), str(tmp_path / "q")
    for pages in (page1, page2, page1):  # the last one replays page 1
        ingest_pages(pages, h, q, merge=True).collect()
    rows = read_history_store(spark, h).orderBy("id").collect()
    assert [r["coin_id"] for r in rows] == ["alpha", "beta", "gamma"]
    assert [r["id"] % 1_000_000 for r in rows] == [0, 1, 0]  # positions on their own pages


def test_no_record_is_lost_where_pages_overlap(spark, tmp_path):
    # Made up: page 1 is longer than its page size, and is fetched by two requests.
    coins = [rec(id=f"c{i}", name=f"C{i}") for i in range(60)]
    pages = pages_df(spark, [json.dumps(coins), json.dumps([rec(id="next")])])
    again = pages_df(spark, [json.dumps(coins[:2])]).selectExpr(
        "request_id + 10 AS request_id", "batch_id", "fetched_at", "page", "per_page", "vs_currency", "http_status", "body")
    for merge in (False, True):
        h, q = str(tmp_path / f"h{merge}"), str(tmp_path / f"q{merge}")
        for part in ([pages, again] if merge else [pages.unionByName(again)]):
            ingest_pages(part, h, q, merge=merge)
        ids = [r["id"] for r in read_history_store(spark, h).collect()]
        assert len(ids) == len(set(ids)) == 63


def test_rejects_of_a_batch_in_two_loads_are_kept_and_replaced(spark, tmp_path):
    h, q = str(tmp_path / "h"), str(tmp_path / "q")
    one = pages_df(spark, [json.dumps([rec(), 5])])
    two = pages_df(spark, [json.dumps(["x"])]).withColumn("request_id", F.lit(2).cast("bigint"))
    for pages in (one, two):
        ingest_pages(pages, h, q, merge=True)
    assert {(r["request_id"], r["pos"]) for r in read_quarantine(spark, q).collect()} == {(1, 1), (2, 0)}
    # A corrected replay of the whole batch leaves neither old rejects nor old rows behind.
    report = ingest_pages(pages_df(spark, ["[]"]), h, q).collect()
    assert read_quarantine(spark, q).count() == 0 and read_history_store(spark, h).count() == 0
    assert [(r["pages"], r["records_loaded"]) for r in report] == [(1, 0)]


def test_rejects_of_a_day_share_a_folder_and_a_replay_keeps_other_batches(spark, tmp_path):
    h, q = str(tmp_path / "h"), str(tmp_path / "q")
    # Made up: 24 batches of one day, each with one element that is no record.
    pages = pages_df(spark, ["[5]"] * 24).withColumn("batch_id", F.format_string("20240101_%02d0000", F.col("request_id") - 1))
    ingest_pages(pages, h, q)
    assert len(list((tmp_path / "q").glob("**/*.parquet"))) == 1
    ingest_pages(pages.where("request_id = 3").withColumn("body", F.lit("[]")), h, q)
    assert sorted(r["request_id"] for r in read_quarantine(spark, q).collect()) == [i for i in range(1, 25) if i != 3]


def test_several_tasks_write_the_reports_of_many_batches(spark, tmp_path):
    report = spark.range(50).selectExpr("format_string('20240101_%06d', id) AS batch_id", "id AS records_extracted", "id AS records_transformed",
                                        "id AS records_loaded", "id AS total_records_in_db")
    write_run_reports(report, str(tmp_path / "reports"))
    files = list((tmp_path / "reports").glob("batch_id=*/part-*.json"))
    assert len(files) == 50 and len({f.name.split("-")[1] for f in files}) > 1


def test_failed_requests_are_reported(spark, tmp_path):
    pages = pages_df(spark, ["<html>busy</html>"], status=503)
    report = ingest_pages(pages, str(tmp_path / "h"), str(tmp_path / "q")).collect()
    assert [(r["pages"], r["pages_failed"], r["records_extracted"]) for r in report] == [(0, 1, 0)]


def test_text_after_the_array_makes_a_page_unreadable(spark):
    bodies = ["[1] trailing", "[1],[2]", "[1] ", "[]", "{}", "null", "", None, "[1"]
    items = [r["n"] for r in I.parse_bodies(pages_df(spark, bodies)).orderBy("request_id").select(F.size("items").alias("n")).collect()]
    assert [n if n is not None and n >= 0 else None for n in items] == [None, None, 1, 0, None, None, None, None, None]


def test_a_position_without_an_id_fails(spark):
    rows = spark.createDataFrame([("20240101_100000", 100_000)], "batch_id string, pos int")
    with pytest.raises(Exception, match="no id for a position"):
        I.assign_ids(rows, dt.datetime(2024, 1, 1)).collect()


def test_unreadable_time_text_is_rejected(spark, tmp_path):
    h, q = str(tmp_path / "h"), str(tmp_path / "q")
    ingest_pages(pages_df(spark, [json.dumps([rec(ath_date="yesterday"), rec(ath_date=None)])]), h, q)
    assert [r["reason"] for r in read_quarantine(spark, q).collect()] == ["bad_time"]
    assert read_history_store(spark, h).count() == 1


def test_strict_load_refuses_whole_batches(spark, tmp_path):
    from tickerflow.plans.ingest import BatchFailed, load_batches
    from tickerflow.schemas import NORMALIZED_SCHEMA

    def row(batch, pos, symbol="ALP", pct=1.5):
        return (batch, pos, f"coin-{pos}", symbol, "Name", 1.0, 10, 1, 1.0, 0.1, pct, 0.2, 1.0, 2.0, 3.0,
                "2023-01-01T00:00:00Z", 0.5, "2020-01-01T00:00:00Z", "2024-01-01T10:00:00+02:00",
                "2024-01-01T10:00:00.000123")

    rows = [row("20240101_100000", 0), row("20240101_100000", 1),
            row("20240101_110000", 0), row("20240101_110000", 1, symbol="ELEVENCHARS"),  # made-up violation
            row("20240101_120000", 0, pct=1000000.0)]  # beyond decimal(10,4)
    df = spark.createDataFrame(rows, NORMALIZED_SCHEMA)
    h, q = str(tmp_path / "h"), str(tmp_path / "q")
    try:
        load_batches(df, h, q, strict=True)
        raised = False
    except BatchFailed:
        raised = True
    assert raised
    stored = read_history_store(spark, h, with_partitions=True).collect()
    assert {r["batch_id"] for r in stored} == {"20240101_100000"} and len(stored) == 2
    lenient = load_batches(df, str(tmp_path / "h2"), str(tmp_path / "q2")).collect()
    assert {r["batch_id"]: r["records_loaded"] for r in lenient} == {
        "20240101_100000": 2, "20240101_110000": 1, "20240101_120000": 0}


def test_only_symbols_have_a_greatest_length(spark):
    assert classify_one(spark, rec(name="N" * 101))["reason"] is None
    assert classify_one(spark, rec(id="c" * 101))["reason"] is None
    assert classify_one(spark, rec(symbol="S" * 11))["reason"] == "too_long"


def test_conform_history_first_violation(spark):
    from tickerflow.schemas import NORMALIZED_SCHEMA

    def row(pos, **over):
        base = dict(batch_id="20240101_100000", pos=pos, coin_id="c", symbol="ALP", name="Name", current_price=1.0,
                    market_cap=10, market_cap_rank=1, total_volume=1.0, price_change_24h=0.1,
                    price_change_percentage_24h=1.5, price_change_percentage_7d=0.2, circulating_supply=1.0,
                    total_supply=2.0, ath=3.0, ath_date="2023-01-01T00:00:00Z", atl=0.5,
                    atl_date="2020-01-01T00:00:00Z", last_updated="2024-01-01T10:00:00+02:00",
                    extraction_timestamp="2024-01-01T10:00:00.000123")
        base.update(over)
        return tuple(base[c] for c in NORMALIZED_SCHEMA.fieldNames())

    # Made-up rows, one per rule, some breaking two rules to check which one is reported.
    rows = [row(0), row(1, coin_id=None, symbol=None), row(2, symbol=None, name=None), row(3, name=None),
            row(4, coin_id="c" * 101, symbol="S" * 11), row(5, symbol="S" * 11), row(6, name="N" * 101),
            row(7, price_change_percentage_24h=1000000.0, last_updated="yesterday"), row(8, last_updated="yesterday"),
            row(9, current_price=4e-9)]
    out = {r["pos"]: r for r in I.conform_history(spark.createDataFrame(rows, NORMALIZED_SCHEMA)).collect()}
    assert [out[i]["violation"] for i in range(10)] == [
        None, "null_coin_id", "null_symbol", "null_name", "long_coin_id", "long_symbol", "long_name", "overflow",
        "bad_time", None]
    assert out[9]["current_price"] == 0 and out[0]["last_updated"] == dt.datetime(2024, 1, 1, 10, 0)
    assert out[0]["extraction_timestamp"] == dt.datetime(2024, 1, 1, 10, 0, 0, 123)


def test_records_of_large_request_numbers_have_ids_in_page_order(spark, tmp_path):
    # Made up: request numbers that fill most of a bigint, beside a small one.
    first = pages_df(spark, [json.dumps([rec(), rec(id="beta", name="Beta")]), json.dumps([rec(id="gamma")])])
    small, large = first.where("request_id = 1"), first.withColumn("request_id", F.col("request_id") + F.lit(9 * 10**18))
    other = large.withColumn("batch_id", F.lit("20240101_100001")).withColumn("request_id", F.col("request_id") + 10)
    found = []
    for name, loads in (("whole", [small.unionByName(large).unionByName(other)]), ("split", [other, large.where("page = 2"), small, large.where("page = 1")])):
        for pages in [*loads, loads[-1]]:
            ingest_pages(pages, str(tmp_path / name), str(tmp_path / f"{name}_q"), merge=True)
        found.append([(r.coin_id, r.id) for r in read_history_store(spark, str(tmp_path / name)).orderBy("id").collect()])
    assert found[0] == found[1] and len({i for _, i in found[0]}) == 8
    assert [coin for coin, _ in found[0]] == ["alpha", "beta", *["alpha", "beta", "gamma"] * 2]
