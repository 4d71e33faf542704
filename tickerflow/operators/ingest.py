"""From fetched listing pages and transformed batches to typed history rows.

Pages are parsed once into variants and exploded to one row per array element; every
step after that is a narrow projection, so ingest shuffles only to drop repeated
landings of a page. Records that cannot load are kept with a reason (quarantine)
instead of failing the batch, unless a strict load is asked for.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, functions as F

from tickerflow.functions import json_values as J
from tickerflow.functions.evaluation import with_columns_once
from tickerflow.functions.symbols import normalize_symbol
from tickerflow.functions.times import batch_time, parse_iso_timestamp, wall_clock_literal
from tickerflow.schemas import HISTORY_COLUMNS, HISTORY_NUMERIC_TYPES

# Keys every listing record must carry, in the order they are checked; the 7d key is optional.
REQUIRED_KEYS = [
    "id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume",
    "price_change_24h", "price_change_percentage_24h", "circulating_supply", "total_supply",
    "ath", "ath_date", "atl", "atl_date", "last_updated",
]
SEVEN_DAY_KEY = "price_change_percentage_7d_in_currency"
# Numeric fields of the normalized record in record order: (field, API key, integer type or None).
NUMERIC_FIELDS = [
    ("current_price", "current_price", None),
    ("market_cap", "market_cap", "bigint"),
    ("market_cap_rank", "market_cap_rank", "int"),
    ("total_volume", "total_volume", None),
    ("price_change_24h", "price_change_24h", None),
    ("price_change_percentage_24h", "price_change_percentage_24h", None),
    ("price_change_percentage_7d", SEVEN_DAY_KEY, None),
    ("circulating_supply", "circulating_supply", None),
    ("total_supply", "total_supply", None),
    ("ath", "ath", None),
    ("atl", "atl", None),
]
TIME_FIELDS = ["ath_date", "atl_date", "last_updated"]
MAX_SYMBOL = 10
MAX_TEXT = 100
# Ids of transformed batches: the digits of the key YYYYMMDD_HHMMSS times this, plus the position.
BATCH_POSITIONS = 100_000
# Ids of fetched records: this, plus the request number times the positions of a page, plus the position.
# Ids of transformed batches stay below it until the year 5000, so of two loads of a snapshot the fetched one has the higher id.
FIRST_FETCHED_ID = 5 * 10**18
PAGE_POSITIONS = 1_000_000
# Requests numbered from here on have no room for that. Their records are numbered within their batch, in a range for each second.
FIRST_LARGE_REQUEST = 2 * 10**12
BATCH_ROWS = 2**28

NORMALIZED_FIELDS = [
    "coin_id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume",
    "price_change_24h", "price_change_percentage_24h", "price_change_percentage_7d", "circulating_supply",
    "total_supply", "ath", "ath_date", "atl", "atl_date", "last_updated", "extraction_timestamp",
]


# --- pages ---------------------------------------------------------------------------
# Repeated landings of a page are not removed from the raw bodies: that would shuffle
# every pretty-printed body. Pages are parsed and classified where they are read, and
# repeats are dropped afterwards on the compact per-element rows, keyed by
# (request_id, pos).

def ok_pages(pages: DataFrame) -> DataFrame:
    """Successful (HTTP 200) page requests, repeats included."""
    return pages.where(F.col("http_status") == 200).select("request_id", "batch_id", "page", "per_page", "body")


def page_requests(pages: DataFrame) -> DataFrame:
    """Each successful request once, with its batch; pages without any element count too."""
    return pages.where(F.col("http_status") == 200).select("batch_id", "request_id").dropDuplicates(["request_id"])


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Add ``items``: the body's elements as variants, NULL when the body is not a JSON array.

    The parser ignores what follows a complete value. Inside an outer array the body must
    be exactly one element, so text after it makes the page unreadable.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(",0]")))
    parsed = with_columns_once(pages, {"_framed": F.try_variant_get(framed, "$", "array<variant>")})
    items = F.when(F.size("_framed") == 2, F.try_variant_get(F.get("_framed", F.lit(0)), "$", "array<variant>"))
    return with_columns_once(parsed, {"items": items}).drop("_framed")


def page_entries(pages: DataFrame, with_unreadable: bool = False) -> DataFrame:
    """One row per element of each 200 page whose body is a JSON array (``pos`` 0-based).

    With ``with_unreadable`` a page whose body is not a JSON array contributes one row
    with ``unreadable`` true and NULL ``pos`` and ``el``. Repeated landings of a page
    give repeated rows; drop them with ``distinct_records`` once the rows are compact.
    """
    parsed = parse_bodies(ok_pages(pages)).withColumn("batch_ts", batch_time("batch_id"))
    keys = ["batch_id", "request_id", "page", "per_page", "batch_ts"]
    if not with_unreadable:
        return parsed.where(F.col("items").isNotNull()).select(
            *keys, F.posexplode("items").alias("pos", "el"), F.lit(False).alias("unreadable"))
    entries = F.when(
        F.col("items").isNull(),
        F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit(None).cast("variant").alias("el"),
                         F.lit(True).alias("unreadable"))),
    ).otherwise(F.transform("items", lambda x, i: F.struct(i.alias("pos"), x.alias("el"),
                                                            F.lit(False).alias("unreadable"))))
    return parsed.select(*keys, F.inline(entries))


def page_elements(pages: DataFrame) -> DataFrame:
    """Elements of readable 200 pages, repeats included."""
    return page_entries(pages)


def distinct_records(rows: DataFrame) -> DataFrame:
    """Drop repeated landings: one row per (request_id, pos), the raw variant left behind."""
    return rows.drop("el").dropDuplicates(["request_id", "pos"])


def raw_elements(pages: DataFrame) -> DataFrame:
    """Distinct elements with their compact JSON text, plus one ``corrupt`` row per unreadable body."""
    entries = page_entries(pages, with_unreadable=True)
    return entries.select(
        "batch_id", "request_id", "page", "pos", F.to_json("el").alias("payload"), F.col("unreadable").alias("corrupt"),
    ).dropDuplicates(["request_id", "pos"])


# --- records -----------------------------------------------------------------------

def classify_elements(elements: DataFrame) -> DataFrame:
    """Coerce every element to the normalized record and say why it cannot load, if it cannot.

    Columns added: ``is_object``, ``missing_key``, ``bad_field``, ``identity_ok``, ``too_long``,
    ``overflow``, ``reason`` (first of bad_body, not_object, missing_key, bad_number,
    null_identity, too_long, overflow) and the record's fields typed as the normalized batch. Each step
    is its own projection so no variant lookup is repeated.
    """
    el = F.col("el")
    text_keys = ["id", "symbol", "name", *TIME_FIELDS]
    staged = with_columns_once(elements, {
        "is_object": J.is_object(el), **{f"_{k}_v": J.field(el, k) for k in text_keys},
    })
    staged = J.coerce_fields(staged, "el", NUMERIC_FIELDS)
    staged = with_columns_once(staged, {
        "identity_ok": J.is_text(F.col("_id_v")) & J.is_text(F.col("_symbol_v")) & J.is_text(F.col("_name_v")),
        "coin_id": J.to_text(F.col("_id_v")),
        "symbol": normalize_symbol(J.to_text(F.col("_symbol_v"))),
        "name": J.to_text(F.col("_name_v")),
        **{t: J.to_text(F.col(f"_{t}_v")) for t in TIME_FIELDS},
        "extraction_timestamp": F.col("batch_ts") if "batch_ts" in elements.columns else batch_time("batch_id"),
    })
    # The verdict columns are plain boolean and text logic over the columns above, written
    # as SQL text: one call instead of hundreds of Column round trips to build them.
    present = {k: f"_{k}_v IS NOT NULL" for k in text_keys}
    present.update({key: f"{name}__present" for name, key, _ in NUMERIC_FIELDS})
    missing = "coalesce(" + ", ".join(f"CASE WHEN NOT ({present[k]}) THEN '{k}' END" for k in REQUIRED_KEYS) + ")"
    bad = "coalesce(" + ", ".join(f"CASE WHEN {f}__bad THEN '{f}' END" for f, _, _ in NUMERIC_FIELDS) + ")"
    overflow = " OR ".join(
        [f"{f}__ovf" for f, _, _ in NUMERIC_FIELDS]
        + [f"({f} IS NOT NULL AND try_cast({f} AS {t.simpleString()}) IS NULL)" for f, t in HISTORY_NUMERIC_TYPES.items()]
    )
    too_long = f"length(symbol) > {MAX_SYMBOL}"
    staged = staged.selectExpr(
        "*", f"{missing} AS missing_key", f"{bad} AS bad_field", f"{too_long} AS too_long", f"{overflow} AS overflow")
    unreadable = "unreadable" if "unreadable" in staged.columns else "false"
    reason = (
        f"CASE WHEN {unreadable} THEN 'bad_body' WHEN NOT is_object THEN 'not_object' "
        "WHEN missing_key IS NOT NULL THEN 'missing_key' WHEN bad_field IS NOT NULL THEN 'bad_number' "
        "WHEN NOT identity_ok THEN 'null_identity' WHEN too_long THEN 'too_long' WHEN overflow THEN 'overflow' END"
    )
    helpers = [c for c in staged.columns if c.startswith("_") or c.endswith(("__bad", "__ovf", "__present"))]
    return staged.selectExpr("*", f"{reason} AS reason").drop(*helpers, "batch_ts")


def with_time_check(classified: DataFrame) -> DataFrame:
    """Give acceptable records whose time text cannot be read the reason 'bad_time'."""
    unread = reduce(or_, (F.col(c).isNotNull() & parse_iso_timestamp(c).isNull() for c in TIME_FIELDS))
    return classified.withColumn("reason", F.coalesce("reason", F.when(unread, "bad_time")))


def coerce_numbers(classified: DataFrame) -> DataFrame:
    """The eleven numeric fields of each object element, with ``ok`` false when a present value is bad."""
    return classified.where("is_object AND NOT unreadable").select(
        "request_id", "pos",
        *["current_price", "total_volume", "price_change_24h", "price_change_percentage_24h",
          "price_change_percentage_7d", "circulating_supply", "total_supply", "ath", "atl",
          "market_cap", "market_cap_rank"],
        F.col("bad_field").isNull().alias("ok"),
    )


def split_malformed(classified: DataFrame) -> DataFrame:
    """Accepted records and rejects of object elements: 'missing:<key>' or 'bad_number:<field>'."""
    reason = (
        F.when(F.col("missing_key").isNotNull(), F.concat(F.lit("missing:"), "missing_key"))
        .when(F.col("bad_field").isNotNull(), F.concat(F.lit("bad_number:"), "bad_field"))
    )
    return classified.where("is_object").select(
        "request_id", "pos", reason.isNull().alias("accepted"), reason.alias("reject_reason")
    )


def normalize_snapshots(classified: DataFrame) -> DataFrame:
    """The 18-field normalized record of each element that has all keys, text identity and good numbers."""
    keep = (
        F.col("is_object") & F.col("missing_key").isNull() & F.col("bad_field").isNull() & F.col("identity_ok")
    )
    return classified.where(keep).select("batch_id", "request_id", "pos", *NORMALIZED_FIELDS)


def ingest_quarantine(classified: DataFrame) -> DataFrame:
    """Every rejected element with batch, request, position and reason; an unreadable body is one
    'bad_body' row with NULL position."""
    return classified.where(F.col("reason").isNotNull()).select("batch_id", "request_id", "pos", "reason")


# --- conforming to history ---------------------------------------------------------

def conform_to_history(df: DataFrame) -> DataFrame:
    """Round numbers to history's decimal scales and parse time text; flag overflows and bad times.

    Rounding is half away from zero. Adds ``overflow`` (a value beyond its column's
    precision) and ``bad_time`` (time text that does not parse); typed columns replace
    the originals.
    """
    typed = {}
    overflow = F.lit(False)
    for name, t in HISTORY_NUMERIC_TYPES.items():
        src = F.col(name)
        typed[name] = src.try_cast(t)
        overflow = overflow | (src.isNotNull() & typed[name].isNull())
    bad_time = F.lit(False)
    for name in TIME_FIELDS + ["extraction_timestamp"]:
        src = F.col(name)
        if dict(df.dtypes)[name] == "string":
            typed[name] = parse_iso_timestamp(src)
            bad_time = bad_time | (src.isNotNull() & typed[name].isNull())
    out = df.select(
        *[typed[c].alias(c) if c in typed else F.col(c) for c in df.columns],
        overflow.alias("overflow_"), bad_time.alias("bad_time"),
    )
    return out.drop(*[c for c in ("overflow",) if c in out.columns]).withColumnRenamed("overflow_", "overflow")


def history_violation() -> Column:
    """First constraint a conformed row breaks: identity NULLs, lengths, precision, time text."""
    coin_id, symbol, name = F.col("coin_id"), F.col("symbol"), F.col("name")
    return (
        F.when(coin_id.isNull(), "null_coin_id").when(symbol.isNull(), "null_symbol").when(name.isNull(), "null_name")
        .when(F.length(coin_id) > MAX_TEXT, "long_coin_id").when(F.length(symbol) > MAX_SYMBOL, "long_symbol")
        .when(F.length(name) > MAX_TEXT, "long_name").when(F.col("overflow"), "overflow")
        .when(F.col("bad_time"), "bad_time")
    )


def conform_history(normalized: DataFrame) -> DataFrame:
    """Distinct (batch_id, pos) rows of normalized batches, typed for history, with their first violation."""
    rows = normalized.dropDuplicates(["batch_id", "pos"])
    return conform_to_history(rows).withColumn("violation", history_violation())


def strict_load_gate(conformed: DataFrame) -> DataFrame:
    """Per batch: distinct rows, violating rows, and 'accept' only when nothing violates."""
    return conformed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("violation").alias("violations"),
    ).withColumn("status", F.when(F.col("violations") == 0, "accept").otherwise("fail"))


def _numbered(first: Column, positions: int) -> Column:
    """``first`` plus the position; a position beyond the range of its page or batch fails the job."""
    pos = F.col("pos").cast("bigint")
    beyond = F.raise_error(F.concat(F.lit(f"no id for a position outside 0 to {positions - 1}: "), pos.cast("string")))
    return F.when((pos < 0) | (pos >= positions), beyond.cast("bigint")).otherwise(first + pos)


def batch_ids() -> Column:
    """Ids that grow with the batch key, then with the position in the batch."""
    return _numbered(F.regexp_replace("batch_id", "_", "").cast("bigint") * BATCH_POSITIONS, BATCH_POSITIONS)


def request_ids() -> Column:
    """Ids that grow with the request, then with the position on its page, whatever the page's length.

    They are NULL for large request numbers; ``with_large_request_ids`` gives those once the whole batch is there.
    """
    small = F.when(F.col("request_id") < FIRST_LARGE_REQUEST, F.col("request_id"))
    return _numbered(F.lit(FIRST_FETCHED_ID) + small * PAGE_POSITIONS, PAGE_POSITIONS)


def with_large_request_ids(rows: DataFrame) -> DataFrame:
    """Number the records of large requests within their batches, above all ids of smaller requests.

    ``rows`` holds whole batches, so that ids do not depend on the loads in which the pages came.
    """
    large = F.col("request_id") >= FIRST_LARGE_REQUEST
    place = F.row_number().over(Window.partitionBy("batch_id", large).orderBy("request_id", "pos"))
    second = F.coalesce(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("extraction_timestamp")), F.lit(0))
    first = FIRST_FETCHED_ID + FIRST_LARGE_REQUEST * PAGE_POSITIONS
    return rows.withColumn("id", F.when(large, F.lit(first) + second * BATCH_ROWS + place).otherwise(F.col("id")))


def assign_ids(df: DataFrame, loaded_at: dt.datetime, ids: Column | None = None) -> DataFrame:
    """Add ``id`` and ``created_at``; ``ids`` defaults to those of transformed batches.

    An id is derived from where its record stood, so replaying a batch yields the same ids
    without a shuffle or a sequence.
    """
    return df.withColumn("id", batch_ids() if ids is None else ids).withColumn("created_at", wall_clock_literal(loaded_at))


def as_history(df: DataFrame) -> DataFrame:
    """History's 20 columns in table order, plus where each row came from: request, position and batch."""
    request = F.col("request_id") if "request_id" in df.columns else F.lit(None).cast("bigint").alias("request_id")
    return df.select(*HISTORY_COLUMNS, request, "pos", "batch_id")
