"""Find credentials in texts, in SQL functions only.

Three patterns name what is surely a secret: a value assigned to a password or key, an access
key id, a long hexadecimal string. Other secrets show by their randomness. A window slides over
every long string of letters, digits and base64 signs; the counts of the characters in it are
kept current, and with them the window's Shannon entropy. What counts as random depends on the
characters that a string is made of. Strings on an allow-list, such as published checksums and
sample keys, are not reported for their entropy.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern, group that holds the secret, and how long that has to be.
KNOWN_FORMS = [("assign", ASSIGNED, 2, 8), ("access", r"AKIA[A-Z0-9]{12,}", 0, 16), ("hex", r"[0-9a-f]{32,}", 0, 32)]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"


class RandomForm(NamedTuple):
    """Strings of certain characters, and the entropy in bits that a window of them has if they are random."""

    kind: str
    characters: str
    window: int
    bits: float


#: The first form that a string has decides. Digits alone are numbers, not secrets.
RANDOM_FORMS = [RandomForm("digits", "[0-9]", 20, math.inf), RandomForm("random_hex", "[0-9a-fA-F]", 20, 3.0),
                RandomForm("random_text", "[A-Za-z0-9+/_=-]", 24, 4.15)]
#: Harmless strings of high entropy: checksums of packages, ids of the form 8-4-4-4-12, samples, the alphabet.
ALLOWED = [r"(?i)^sha(1|256|384|512)[-=_]", r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$", "(?i)example|sample|placeholder",
           "(?i)abcdefgh|01234567|12345678"]

_FIRST, _LAST = ord("+"), ord("z")
_SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """``start``, ``end`` (in characters, end exclusive) and the text of ``group`` for all matches, left to right."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    lengths = F.zip_with(F.split(text, pattern), whole, lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("length")))
    parts = F.zip_with(lengths, values, lambda at, value: F.struct(at["gap"].alias("gap"), at["length"].alias("length"), value.alias("value")))

    def add(done: Column, part: Column) -> Column:
        start = done["end"] + part["gap"]
        found = F.struct(start.alias("start"), (start + part["length"]).alias("end"), part["value"].alias("value"))
        return F.struct((start + part["length"]).alias("end"), F.concat(done["found"], F.array(found)).alias("found"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast(_SPANS).alias("found"))
    # The text after the last match has no match behind it.
    found = F.aggregate(F.filter(parts, lambda part: part["length"].isNotNull()), start, add, lambda done: done["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(F.array().cast(_SPANS))


def highest_entropy(string: Column, window: int) -> Column:
    """Largest Shannon entropy, in bits, of ``window`` neighbouring characters; 0 for shorter strings."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c) - _FIRST)
    left = F.slice(F.concat(F.array_repeat(F.lit(-1), window), codes), F.lit(1), F.size(codes))
    steps = F.zip_with(codes, left, lambda new, old: F.struct(new.alias("new"), old.alias("old")))
    weights = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])

    def slide(state: Column, step: Column) -> Column:
        new, old, counts = step["new"], step["old"], state["counts"]
        before, gone = F.get(counts, new), F.get(counts, old)
        change = (F.get(weights, before + 1) - F.get(weights, before)
                  - F.when(old >= 0, F.get(weights, gone) - F.get(weights, gone - 1)).otherwise(0.0))
        total = state["total"] + F.when(new == old, 0.0).otherwise(change)
        size = F.least(state["size"] + 1, F.lit(window))
        kept = F.transform(counts, lambda n, i: n + (i == new).cast("int") - (i == old).cast("int"))
        return F.struct(kept.alias("counts"), total.alias("total"), size.alias("size"),
                        F.when(size == window, F.least(state["lowest"], total)).otherwise(state["lowest"]).alias("lowest"))

    start = F.struct(F.array_repeat(F.lit(0), _LAST - _FIRST + 1).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("size"),
                     F.lit(window * math.log2(window)).alias("lowest"))
    return F.aggregate(steps, start, slide, lambda state: F.lit(math.log2(window)) - state["lowest"] / window)


def _random_kind(string: Column, forms: list[RandomForm], allowed: list[str]) -> Column:
    """The kind of random string that ``string`` is, null if it is none."""
    kind = F.when(F.regexp_like(string, F.lit("|".join(f"(?:{p})" for p in allowed))), None) if allowed else F.when(F.lit(False), None)
    for form in forms:
        random = F.when(highest_entropy(string, form.window) >= form.bits, form.kind) if form.bits < math.inf else F.lit(None)
        kind = kind.when(~F.regexp_like(string, F.lit(f"[^{form.characters[1:]}")), random)
    return kind


def secret_spans(text: Column, forms: list[RandomForm] | None = None, allowed: list[str] | None = None) -> Column:
    """Secrets in ``text`` as an array of ``start``, ``end`` and ``kind``, by start, then by kind in the order of the lists.

    Places count characters, and ``end`` is exclusive. Patterns are matched each on its own, so
    their spans may overlap. A random string is left out where a pattern has found part of it.
    A null text has no secrets.
    """
    text, forms = F.coalesce(text, F.lit("")), RANDOM_FORMS if forms is None else forms
    allowed = ALLOWED if allowed is None else allowed

    def span(found: Column, order: int | Column, kind: str | Column) -> Column:
        order, kind = (F.lit(x) if isinstance(x, (int, str)) else x for x in (order, kind))
        return F.struct(found["start"].alias("start"), order.alias("order"), found["end"].alias("end"), kind.alias("kind"))

    def of_form(order: int, kind: str, pattern: str, group: int, least: int) -> Column:
        return F.transform(F.filter(matches(text, pattern, group), lambda m: F.length(m["value"]) >= least), lambda m: span(m, order, kind))

    known = F.concat(*[of_form(order, *form) for order, form in enumerate(KNOWN_FORMS)])
    random = F.filter(F.transform(matches(text, CANDIDATE), lambda m: span(m, len(KNOWN_FORMS), _random_kind(m["value"], forms, allowed))),
                      lambda s: s["kind"].isNotNull())
    both = F.transform(F.array(F.struct(known.alias("known"), random.alias("random"))), lambda found: F.concat(
        found["known"], F.filter(found["random"], lambda s: ~F.exists(
            found["known"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))))
    return F.transform(F.array_sort(F.get(both, F.lit(0))), lambda s: F.struct(s["start"], s["end"], s["kind"]))
