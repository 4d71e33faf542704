"""Removal of repeated passages against a comparison of all strings, on texts made up here."""

import hashlib
from collections import Counter

import numpy as np

from tickerflow.llm.repeated_passages import LENGTH, remove_repeats


def plainly_removed(texts):
    """Per text its bytes without those that a repeated string covers, and how many runs went."""
    count = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    found = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - LENGTH + 1):
            if count[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = True
        found.append((bytes(b for b, g in zip(t, gone) if not g), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
    return found


def test_the_same_bytes_go_as_in_a_comparison_of_all_strings(spark):
    rng = np.random.default_rng(5)

    def letters(n):
        return "".join(rng.choice(list("ab é"), n))

    passages = [letters(n) for n in (250, 330, 399, 400, 401, 450, 700)]
    texts = ["".join(letters(int(rng.integers(0, 90))) + passages[i] for i in rng.integers(0, len(passages), 3)) for _ in range(40)]
    texts += [texts[0], "a" * 1000, "ab" * 600, "", None, "é" * 200, "short", texts[1][:500]]
    docs = spark.createDataFrame([(i, t, i % 3) for i, t in enumerate(texts)], "doc_id long, text string, doc long")
    rows = {r.doc_id: r for r in remove_repeats(docs, carry=("doc",)).collect()}
    expected = plainly_removed([(t or "").encode() for t in texts])
    assert len(rows) == len(texts)
    for i, (kept, runs) in enumerate(expected):
        size = len((texts[i] or "").encode())
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, rows[i].doc) == (size, size - len(kept), runs, i % 3)
        assert rows[i].kept_sha256 == hashlib.sha256(kept).hexdigest() and rows[i].kept == kept.decode(errors="ignore")
