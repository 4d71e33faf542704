"""Secret scanning against Python's regular expressions and a plain entropy. All credentials here are made up."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickerflow.llm.queries import secrets_in_texts
from tickerflow.llm.secrets import RANDOM_FORMS, highest_entropy, secret_spans

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
TOKEN = "q7RtZ2vKx9LmP4wNc8HsJ5dYb3Fg"


def known_spans(text):
    found = [(*m.span(), 0, "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), 1, "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(*m.span(), 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(a, b, kind) for a, b, _, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def spans_of(spark, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return {r.i: [tuple(s) for s in r.found] for r in table.select("i", secret_spans(F.col("text")).alias("found")).collect()}


def test_known_forms_equal_regular_expressions(spark):
    pick = random.Random(8)
    parts = ["password", "API_key", "apikey", "ToKeN", "secret", "ſecret", "=", ":", " ", "  ", '"', "'", "x1.y2", "abcd", "AKIA", "AKIAAB12CD34EF56",
             "0f" * 16, "0f" * 15, "é", "🙂", "\n", "token=short", "api_key : longenough", "KEY"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 25))) for _ in range(600)] + ["", None, "token=abcdefgh" * 300]
    found = spans_of(spark, texts)
    for i, text in enumerate(texts):
        known = [s for s in found[i] if s[2] in ("assign", "access", "hex")]
        assert known == known_spans(text or ""), text


def test_entropy_of_the_best_window(spark):
    pick = random.Random(9)
    strings = ["".join(pick.choices("abcXYZ019+/", k=k)) for k in (1, 5, 6, 7, 30, 200)] + ["a" * 50, "ab" * 9]

    def entropy(window):
        return -sum(n / len(window) * math.log2(n / len(window)) for n in Counter(window).values())

    rows = spark.createDataFrame([(s,) for s in strings], "s string").select("s", highest_entropy(F.col("s"), 6).alias("bits")).collect()
    for r in rows:
        expected = max((entropy(r.s[i:i + 6]) for i in range(len(r.s) - 5)), default=0)
        assert r.bits == pytest.approx(expected, abs=1e-9)


def test_random_strings_are_found_and_harmless_ones_left_alone(spark):
    harmless = ["internationalization-of-very-long-words", "/usr/share/lib/python/packages/numbers", "12345678901234567890123", "z" * 100,
                f"sha256-{TOKEN}", "123e4567-e89b-12d3-a456-426614174000", f"{TOKEN}EXAMPLE", "Donaudampfschifffahrtsgesellschaft"]
    texts = [f"é see {TOKEN} here", "key 9F8E7D6C5B4A3F2E1D0C9B8A", f"password={TOKEN}", *harmless]
    found = spans_of(spark, texts)
    assert found[0] == [(6, 6 + len(TOKEN), "random_text")] and found[1] == [(4, 28, "random_hex")]
    assert found[2] == [(0, 9 + len(TOKEN), "assign")]  # found by its form, so not reported again
    assert {texts[i]: found[i] for i in range(3, len(texts)) if found[i]} == {}
    assert [f.kind for f in RANDOM_FORMS] == ["digits", "random_hex", "random_text"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents(spark, data_root, folder):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = secrets_in_texts(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(texts)
    for r in rows:
        known = known_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in known).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[2] == k for s in known) for k in ("assign", "access", "hex"))
        assert set(r.spans.split(",")) >= {f"{k}:{a}:{b}" for a, b, k in known}
