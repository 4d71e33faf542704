"""Quality rules against a plain statement of them, on texts made up here."""

import re
from collections import Counter

import numpy as np

from tickerflow.llm.quality_rules import apply_quality_rules

SCHEMA = "doc_id long, source string, text string"
CLEAN = " ".join(f"w{i}" for i in range(25))


def plain_features(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = {run for run, n in Counter(runs).items() if n > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, run in enumerate(runs) if run in often for k in range(8)}))


def test_features_are_those_of_a_plain_count(spark):
    rng = np.random.default_rng(11)
    parts = ["a", "b", "é🙂", "#x", "|", " ", " ", "\n", "\t", " ", "one two three four five six seven eight nine ", "a b\n"]
    texts = ["".join(rng.choice(parts, n)) for n in range(150)] + ["", None, "x" * 9000, "x " * 9000]
    docs = spark.createDataFrame([(i, None if i % 5 == 0 else f"h{i % 5}", t) for i, t in enumerate(texts)], SCHEMA)
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, *_, repeated = expected = plain_features(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (n < 20 or 100 * repeated > 30 * n)


def hosts(spark, failures):
    """Documents of hosts, given how many of how many fail for being short."""
    rows = [(host, "short" if i < bad else CLEAN) for host, (bad, n) in failures.items() for i in range(n)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)


def kept_hosts(docs):
    return {r.source for r in apply_quality_rules(docs).where("kept").select("source").distinct().collect()}


def test_an_unusual_host_is_rejected_and_a_small_one_spared(spark):
    sound = {f"sound{i}": (1, 20) for i in range(30)}
    assert kept_hosts(hosts(spark, sound | {"bad": (24, 60), "small": (1, 2)})) == {*sound, "small"}


def test_hosts_are_not_rejected_for_few_failures_nor_kept_for_being_many(spark):
    flawless = {f"flawless{i}": (0, 50) for i in range(30)}
    assert kept_hosts(hosts(spark, flawless | {"slightly worse": (5, 50)})) == {*flawless, "slightly worse"}
    assert kept_hosts(hosts(spark, {f"bad{i}": (45, 50) for i in range(9)} | {"good": (1, 50)})) == {"good"}
