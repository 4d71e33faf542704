"""How the language model joins and packs what its tasks count, on made-up texts."""

import numpy as np
import pyarrow as pa

from tickerflow.llm.language_model import packed, token_groups, tokens_of, unpacked


def test_slices_of_texts_are_looked_up_together():
    texts = ["One two", None, "two " * 100_000, "", "é three", "two " * 200_000, "end"]
    tokens, begins = tokens_of([(t or "").encode() for t in texts])
    groups = list(token_groups(pa.array(texts), 10**9))
    assert len(groups) == 1
    assert np.array_equal(groups[0][0], tokens) and np.array_equal(groups[0][1], begins)
    parts = list(token_groups(pa.array(texts), 1))
    assert len(parts) > 1 and np.array_equal(np.concatenate([p[0] for p in parts]), tokens)


def test_sorted_keys_are_packed_into_fewer_bytes():
    keys = np.sort(np.random.default_rng(3).integers(0, 1 << 63, 100_000, np.uint64))
    counts = np.ones(len(keys), np.uint32)
    halves = [keys[:70_000], keys[70_000:]]
    assert len(packed(keys)) < 6.6 * len(keys) and len(packed(counts)) < len(counts) // 100
    assert np.array_equal(unpacked([packed(h) for h in halves], [len(h) for h in halves], np.uint64), keys)
    assert np.array_equal(unpacked([packed(counts)], [len(counts)], np.uint32), counts)
