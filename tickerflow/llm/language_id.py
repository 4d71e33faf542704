"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, found by the forward algorithm;
a text's is the product over its words. Probabilities are learned by expectation
maximisation from the words of a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.pieces import shared_prefix, vocabulary
from tickerflow.llm.texts import WORD_PATTERN, as_bytes, in_slices, kept_between_tasks, lower_ascii, release_caches, word_bounds
from tickerflow.llm.word_cache import WordCache

UNDETERMINED = "und"
_UNKNOWN = 1e-9  # of a character that no piece covers, alike in all languages
_SMALL = 1e-200


class PieceProbabilities:
    """``rows[piece]`` holds a piece's probability in each of ``languages``."""

    def __init__(self, languages: list[str], rows: dict[str, tuple[float, ...]], rest: tuple[float, ...]) -> None:
        self.languages, self.rows, self.rest = languages, rows, rest


class WordScores(WordCache):
    """Log probability of words in each language, and whether a word has a letter."""

    def __init__(self, model: PieceProbabilities, pieces: set[str], limit: int = 1_000_000) -> None:
        self.model, self.pieces = model, pieces
        self.longest = max(map(len, pieces), default=1)
        super().__init__(len(model.languages) + 1, np.float64, limit)

    def learn(self, words: list[str]) -> np.ndarray:
        rows, rest, pieces, longest = self.model.rows, self.model.rest, self.pieces, self.longest
        many = range(len(self.model.languages))
        # By depth in the trie of words: forward sums of all languages, and the log of what was scaled away.
        sums, scales = [[1.0] * len(many)], [0.0]
        before, found = "", np.empty((len(words), self.width))
        for i, plain in enumerate(words):
            word = " " + plain.lower()
            depth = shared_prefix(before, word)
            del sums[depth + 1:], scales[depth + 1:]
            for end in range(depth + 1, len(word) + 1):
                total, scale = [0.0] * len(many), scales[end - 1]
                for start in range(max(0, end - longest), end):
                    piece = word[start:end]
                    if piece in pieces:
                        known, here = rows.get(piece, rest), sums[start]
                        back = 1.0 if scales[start] == scale else np.exp(scales[start] - scale)
                        for k in many:
                            total[k] += here[k] * known[k] * back
                if not total[0]:
                    total = [x * _UNKNOWN for x in sums[end - 1]]
                top = max(total)
                if top < _SMALL:
                    total, scale = [max(x / top, _SMALL) for x in total], scale + float(np.log(top))
                sums.append(total)
                scales.append(scale)
            before = word
            found[i, :-1] = np.log(sums[-1]) + scales[-1]
            found[i, -1] = any(map(str.isalpha, plain))
        return found


def learn_pieces(
    counts: dict[str, dict[str, int]], pieces: set[str], rounds: int = 3, smoothing: float = 0.1
) -> PieceProbabilities:
    """Fit every language's piece probabilities to its word counts by expectation maximisation."""
    languages = sorted(counts)
    longest = max(map(len, pieces), default=1)
    lattices = {}
    for word in {w for words in counts.values() for w in words}:
        text = " " + word
        lattices[word] = len(text), [
            (a, b, text[a:b]) for b in range(1, len(text) + 1) for a in range(max(0, b - longest), b) if text[a:b] in pieces]
    fitted = []
    for language in languages:
        # Longer pieces start rarer, so that no segmentation is favoured for its number of pieces.
        chances = {p: 0.05 ** len(p) for p in pieces}
        for _ in range(rounds):
            expected: dict[str, float] = {}
            for word, times in counts[language].items():
                n, arcs = lattices[word]
                forward, backward = [1.0] + [0.0] * n, [0.0] * n + [1.0]
                for a, b, piece in arcs:
                    forward[b] += forward[a] * chances[piece]
                if forward[n] < _SMALL:
                    continue  # it holds a character without a piece, or is too long to be one word
                for a, b, piece in reversed(arcs):
                    backward[a] += backward[b] * chances[piece]
                for a, b, piece in arcs:
                    share = forward[a] * chances[piece] * backward[b] / forward[n]
                    expected[piece] = expected.get(piece, 0.0) + times * share
            total = sum(expected.values()) + smoothing * len(pieces)
            chances = {p: (expected.get(p, 0.0) + smoothing) / total for p in pieces}
        fitted.append((chances, smoothing / total))
    rest = tuple(r for _, r in fitted)
    seen = {p for p in pieces if any(chances[p] > r for chances, r in fitted)}
    return PieceProbabilities(languages, {p: tuple(chances[p] for chances, _ in fitted) for p in seen}, rest)


def train_language_model(
    labelled: DataFrame, model_file: str, text_column: str = "text", label_column: str = "lang", words_per_language: int = 60_000
) -> PieceProbabilities:
    """Learn from a sample of labelled texts that holds about ``words_per_language`` words of each language.

    The sample is drawn by text hash, so reruns agree. Null texts and labels are left out.
    The driver receives the sample's distinct words with their counts.
    """
    words = F.split(F.lower(text_column), r"[\x20\x09-\x0D]+")
    texts = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull())
    sizes = texts.groupBy(label_column).agg(F.sum(F.length(text_column)).alias("size")).collect()
    # Six characters a word is an estimate that only sets the sample's size.
    share: Column = F.lit(0.0)
    for row in sizes:
        share = F.when(F.col(label_column) == row[0], min(1.0, 6.0 * words_per_language / max(1, row["size"]))).otherwise(share)
    sample = texts.where(F.pmod(F.xxhash64(text_column), F.lit(1_000_003)) < share * 1_000_003)
    found = (sample.select(F.col(label_column).alias("label"), F.explode(words).alias("word")).where("word != ''")
             .groupBy("label", "word").count().collect())
    counts: dict[str, dict[str, int]] = {row[0]: {} for row in sizes}
    for label, word, count in found:
        counts[label][word] = count
    return learn_pieces(counts, vocabulary(model_file).in_words())


@kept_between_tasks
@lru_cache(maxsize=1)
def word_scores(model: PieceProbabilities, model_file: str) -> WordScores:
    """This process's word scores for the model in use."""
    return WordScores(model, vocabulary(model_file).in_words())


def identify_languages(
    docs: DataFrame, model: PieceProbabilities, model_file: str, id_column: str = "doc_id", text_column: str = "text",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The most probable language of every text.

    Returns one row per input row: ``id_column``, ``carry``, ``lang_pred`` and ``score``, that
    language's share of the probability per word over all languages. Null texts and texts
    without a letter, and all texts if no language was learned, are ``und`` with score 0.
    """
    # A carried text goes to the tasks once.
    carried = ["text" if c == text_column else f"c{i}" for i, c in enumerate(carry)]
    source = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"),
                         *[F.col(c).alias(name) for c, name in zip(carry, carried) if name != "text"])
    kept = ", ".join(f"{name} {source.schema[name].dataType.simpleString()}" for name in ("id", *carried))
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_caches(but=word_scores)
        known = word_scores(held.value, model_file)
        for batch in batches:
            done = 0
            for texts in in_slices(batch.column("text")):
                data = lower_ascii(as_bytes(b" ".join([*texts, b""])))
                starts, ends = word_bounds(data)
                rows = known.rows(data, starts, ends)
                upto = np.concatenate((np.zeros((1, rows.shape[1])), np.cumsum(rows, axis=0)))
                place = np.searchsorted(starts, np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts]))))
                totals = np.diff(upto[place], axis=0)
                best, score = judge(totals, np.diff(place))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(done, len(texts)) for c in ("id", *carried)), pa.array(names[best], pa.string()), pa.array(score)],
                    ["id", *carried, "lang_pred", "score"])
                done += len(texts)

    return source.mapInArrow(run, f"{kept}, lang_pred string, score double").select(
        F.col("id").alias(id_column), *[F.col(name).alias(c) for c, name in zip(carry, carried)], "lang_pred", "score")


def judge(totals: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best language of each text (the last place stands for none) and its share per word."""
    logs, letters = totals[:, :-1], totals[:, -1]
    if not logs.shape[1]:
        return np.zeros(len(totals), np.int64), np.zeros(len(totals))
    best = np.argmax(logs, axis=1)
    shares = np.exp((logs - logs.max(axis=1, keepdims=True)) / np.maximum(1, np.minimum(words, 5))[:, None])
    lettered = letters > 0.5
    return np.where(lettered, best, logs.shape[1]), np.where(lettered, 1 / shares.sum(axis=1), 0.0)
