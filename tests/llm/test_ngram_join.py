"""The n-gram join against all pairs compared in plain Python, on made-up texts."""

import random
import uuid

import numpy as np
import pytest

from tickerflow.llm.ngram_join import SPREAD_COUNTS, near_duplicates, sketch_row


def shingles(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_linked(texts, percent, size):
    """For each text the smallest index that links of ``percent`` similarity lead to."""
    sets = [shingles(t, size) for t in texts]
    label = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if label[i] != label[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


@pytest.mark.parametrize(("percent", "size"), [(90, 3), (80, 5)])
def test_components_equal_all_pairs(spark, percent, size):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", "One", "one", "one two", "one  TWO"]
    for _ in range(12):
        base = [pick.choice(words) for _ in range(pick.randint(30, 160))]
        for _ in range(12):  # chains of edits: neighbours are similar, the ends often are not
            texts.append(" ".join(base))
            for _ in range(pick.randint(0, 2)):
                base[pick.randrange(len(base))] = pick.choice(words)
    pick.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates(docs, percent=percent, words=size).collect()
    expected = smallest_linked(texts, percent, size)
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(expected))
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(shingles(t, size)) for i, t in enumerate(texts)}


def test_documents_without_words_stay_alone(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n ")], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {1: (0, 1), 2: (0, 2), 3: (0, 3)}


def test_counts_by_hash_range_are_as_wide_as_a_text_needs(spark):
    # Two near copies on both sides of the width of a byte, and a short text.
    texts = [" ".join(map(str, range(n))) for n in (106_000, 116_000, 100)]
    widths = [len(sketch_row(t.encode(), np.zeros(0, np.uint64), 90, 3)[3]) // SPREAD_COUNTS for t in texts]
    assert widths == [1, 2, 1]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {0: 0, 1: 0, 2: 2}


def test_only_the_groups_stay_on_disk(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickerflow.llm.texts.run_folder", lambda _, name: str(tmp_path / name / uuid.uuid4().hex))
    texts = [" ".join(map(str, range(n))) for n in (300, 310, 50)]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {p.parent.parent.name for p in tmp_path.rglob("*.parquet")} == {"near-groups"}
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 2}
