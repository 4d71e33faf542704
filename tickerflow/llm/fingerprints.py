"""Document fingerprints by one-permutation MinHash, in SQL functions only.

All shingles of a text are hashed once. The top bits of a hash choose one of 128 bins and
the smallest hash of each bin stands for it. An empty bin borrows from a full one: it tries
bins in an order given by universal hashes of its own number, so that texts with much in
common borrow alike (optimal densification).
The fingerprint keeps the low eight bits of every bin. Two unlike bins agree in them once in
256 times, which the likeness takes into account.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 128
SHINGLE_WORDS = 5
ROWS_PER_RANGE = 4000
_BIN_SHIFT = 64 - BINS.bit_length() + 1
_LAST = (1 << _BIN_SHIFT) - 1


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


#: The largest hash of every bin. Sorted among a text's hashes, it comes first only in an empty bin.
_ENDS = "array(" + ", ".join(f"{_signed(b << _BIN_SHIFT | _LAST)}L" for b in range(BINS)) + ")"

#: Multipliers and offsets of the universal hashes that say where an empty bin looks.
PROBES = [(random.Random(k).randrange(1, 1 << 22, 2), random.Random(-k - 1).randrange(1 << 22)) for k in range(12)]
#: So many rounds fill all bins from any single full one.
ROUNDS = 4


def _let(value: str, name: str, then: str) -> str:
    """SQL that works out ``value`` once and uses it as ``name``."""
    return f"transform(array({value}), {name} -> {then})[0]"


def minhash_bins(text: str) -> Column:
    """The low eight bits of each bin for the text column named ``text``.

    Shingles are runs of five words as they stand; a shorter text is one shingle. A null text
    and one without words give an empty array.
    """
    trimmed = r"btrim(t, ' \t\n\u000b\u000c\r')"
    words = f"transform(split({trimmed}, '[ \\\\x09-\\\\x0D]+'), x -> xxhash64(x))"
    parts = ", ".join(f"get(w, i + {k})" for k in range(SHINGLE_WORDS))
    shingles = _let(words, "w", f"transform(sequence(0, greatest(size(w) - {SHINGLE_WORDS}, 0)), i -> xxhash64({parts}))")
    bin_of = f"shiftrightunsigned({{}}, {_BIN_SHIFT})".format
    firsts = _let(f"sort_array(concat({shingles}, {_ENDS}))", "s",
                  f"filter(s, (x, i) -> i = 0 or {bin_of('x')} <> {bin_of('s[i - 1]')})")
    # A full bin as its low byte, an empty one as null until it has borrowed.
    bins = _let(firsts, "b", f"transform(b, x -> if((x & {_LAST}L) = {_LAST}L, null, cast(x & 255L as smallint)))")
    tried = ", ".join(f"get(d, (i * {m} + {a}) div 65536 % {BINS})" for m, a in PROBES)
    for _ in range(ROUNDS):
        bins = _let(bins, "d", f"transform(d, (x, i) -> coalesce(x, {tried}))")
    return F.expr(_let(f"coalesce(`{text}`, '')", "t", f"if({trimmed} = '', cast(array() as array<smallint>), {bins})"))


def packed(bins: Column) -> Column:
    """The bins as hexadecimal text, two digits a bin."""
    return F.array_join(F.transform(bins, lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles, 0 to 1; texts without words are like each other only."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.lit(BINS)
    chance = 1 / 256
    return (F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double"))
            .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance))))


def with_next(docs: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Each row with ``next_<column>`` of the row with the next higher id; after the last comes the first.

    Rows that share an id follow each other by hash; rows without an id come first. Ids are
    cut into ranges of equal row counts, and the first row of a range is copied behind the
    range before it, so texts are moved once and no task sees more than a range.
    """
    ids = docs.select(F.col(id_column).cast("long").alias("id"))
    ranges = max(1, ids.count() // ROWS_PER_RANGE)
    cuts = ids.agg(F.percentile_approx("id", [k / ranges for k in range(1, ranges + 1)], 20 * ranges)).first()[0] or []
    cuts = sorted(set(cuts))[:-1]
    steps = ", ".join(str(1 << k) for k in reversed(range(len(cuts).bit_length())))
    # A binary search among the cuts, one step per power of two.
    place = (f"aggregate(array({steps}), 0, (p, k) -> if(get(array({', '.join(f'{c}L' for c in cuts)}), p + k - 1) < id, p + k, p))"
             if cuts else "0")
    spot = F.struct(F.col("id").isNotNull().alias("known"), F.col("id"))
    starts = (ids.withColumn("range", F.expr(place)).groupBy("range").agg(F.min(spot).alias("first"))
              .orderBy("range").collect())
    before = docs.sparkSession.createDataFrame(
        [(r["first"]["id"], starts[i - 1]["range"]) for i, r in enumerate(starts)], "first_id long, before int")
    placed = (docs.withColumn("id", F.col(id_column).cast("long")).withColumn("range", F.expr(place))
              .join(F.broadcast(before), F.col("id").eqNullSafe(F.col("first_id")), "left"))
    copies = F.filter(F.array(F.struct(F.col("range"), F.lit(False).alias("copy")),
                              F.struct(F.col("before").alias("range"), F.lit(True).alias("copy"))), lambda x: x["range"].isNotNull())
    kept = [c for c in docs.columns]
    order = Window.partitionBy("range").orderBy("copy", F.col("id").asc_nulls_first(), "tie")
    return (placed.withColumn("tie", F.xxhash64(*[c for c in columns if c in docs.columns]))
            .select(*kept, "id", "tie", F.explode(copies).alias("at")).select(*kept, "id", "tie", "at.*")
            .select(*kept, "copy", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("copy")).drop("copy"))


def fingerprint_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they look.

    The edited text has the last half of its characters replaced by as many of the start of
    the next document (all of it, if it is shorter). Returns ``id_column``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, the likeness to the edited text and to the next document. Null texts are
    empty.
    """
    texts = docs.select(F.col(id_column).alias("doc"), F.coalesce(text_column, F.lit("")).alias("body"))
    pairs = with_next(texts.withColumn("bins", minhash_bins("body")), "doc", ["body", "bins"])
    n = F.length("body")
    half = F.floor(n / 2).cast("int")
    edited = pairs.select(
        "doc", "bins", "next_bins", n.cast("long").alias("n_chars"),
        F.concat(F.substring("body", F.lit(1), n - half), F.substring("next_body", F.lit(1), half)).alias("edited"))
    edited = edited.withColumn("edited_bins", minhash_bins("edited"))
    return edited.select(
        F.col("doc").alias(id_column), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        packed(F.col("bins")).alias("fingerprint"), packed(F.col("edited_bins")).alias("edited_fingerprint"),
        likeness(F.col("bins"), F.col("edited_bins")).alias("near_edited"),
        likeness(F.col("bins"), F.col("next_bins")).alias("near_next"))
