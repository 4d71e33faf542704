"""Periodic runs and common extensions against plain loops, on made-up sequences."""

import random

import numpy as np

from tickerflow.llm.common_extensions import CommonExtensions
from tickerflow.llm.periodic_runs import find_periodic_runs, periodic_runs


def sequence(pick):
    n, letters = pick.choice([0, 1, 5, 6, 7, 8, 30, 90, 250]), pick.choice([1, 2, 3, 50])
    values = [pick.randrange(letters) for _ in range(n)]
    for _ in range(pick.randint(0, 4) if n > 8 else 0):
        first = pick.randrange(n)
        period = pick.randint(1, max(1, (n - first) // 4))
        for i in range(first + period, pick.randint(first, n)):
            values[i] = values[i - period]
    return values


def all_runs(values):
    found = {}
    for q in range(1, len(values) // 4 + 1):
        i = 0
        while i + q < len(values):
            start = i
            while i + q < len(values) and values[i] == values[i + q]:
                i += 1
            if i - start + q >= max(6, 4 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted((s, q, n) for (s, n), q in found.items())


def test_common_extensions_equal_comparing_value_by_value():
    pick = random.Random(1)
    for _ in range(60):
        values = sequence(pick)
        if len(values) < 2:
            continue
        extensions = CommonExtensions(np.array(values, np.uint64))
        pairs = [sorted(pick.sample(range(len(values)), 2)) for _ in range(40)]
        expected = [next((k for k in range(len(values) - b) if values[a + k] != values[b + k]), len(values) - b) for a, b in pairs]
        a, b = np.array(pairs).T
        assert extensions.of(a, b).tolist() == expected == extensions.of(b, a).tolist()


def test_runs_equal_trying_all_periods():
    pick = random.Random(2)
    for _ in range(120):
        texts = [sequence(pick) for _ in range(pick.randint(1, 6))]
        found = periodic_runs([np.array(t, np.uint64) for t in texts]).tolist()
        assert [[(s, q, n) for i, s, n, q in found if i == k] for k in range(len(texts))] == [all_runs(t) for t in texts]


def test_texts_lose_what_repeats(spark):
    texts = [None, "", " \n ", "a b a b a b a b c", "x  é é\té é é é\ny", "no repeats here", "w " * 5, "w " * 5000]
    docs = spark.createDataFrame([(t, i, "kept") for i, t in enumerate(texts)], "text string, runs int, collapsed string")
    rows = find_periodic_runs(docs.withColumnRenamed("runs", "doc_id")).collect()
    assert [r.collapsed for r in sorted(rows)] == ["", "", "", "a b c", "x é y", "no repeats here", "w w w w w", "w"]
    assert {r.doc_id: [tuple(x) for x in r.runs] for r in rows if r.runs} == {3: [(0, 8, 2)], 4: [(1, 6, 1)], 7: [(0, 5000, 1)]}
    assert find_periodic_runs(docs.where("false"), keep=()).count() == 0
