"""Quality rules per document and per host.

A document fails on its own when it is too short or repeats itself. A host whose documents
fail too often is rejected as a whole. Small hosts have noisy failure rates, so each rate
is shrunk towards the rate of all hosts with a beta prior fitted to the hosts themselves.
The same prior says how far apart sound hosts lie, and so which rate stands out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.texts import SpanHashes, as_bytes, map_rows, stored, windows, word_bounds

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
FEATURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def text_features(text: bytes, window: int = 8) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, words in repeated windows."""
    data = as_bytes(text)
    starts, ends = word_bounds(data)
    if not len(starts):
        return 0, 0, 0, 0, 0
    hashes = SpanHashes(data)
    words = hashes.of(starts, ends)
    continued = np.count_nonzero((data & 0xC0) == 0x80)
    word_chars = int((ends - starts).sum()) - continued
    breaks = np.flatnonzero(data == 0x0A)
    line_starts, line_ends = np.append(0, breaks + 1), np.append(breaks, len(data))
    spoken = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    lines = hashes.of(line_starts[spoken], line_ends[spoken])
    repeated = np.flatnonzero(_repeated(windows(words, window)))
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + window, -1)
    return (len(words), word_chars, int(np.count_nonzero(_SYMBOL[data])), len(lines) - len(np.unique(lines)),
            int(np.count_nonzero(np.cumsum(steps[:-1]))))


def host_rates(judged: DataFrame, host_column: str) -> DataFrame:
    """``host_column``, ``host_docs``, ``host_failures``, ``host_rate`` and ``unusual_rate``.

    ``host_rate`` is the shrunk failure rate; ``unusual_rate`` lies three standard deviations
    of the prior above its mean.

    The prior has the mean of all documents and the spread between hosts that is left after
    the noise of counting (method of moments). Without such spread it is as strong as all
    documents together and every host gets nearly the common rate.
    """
    hosts = judged.groupBy(host_column).agg(
        F.count("*").alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("host_failures"))
    mean = F.sum("host_failures") / F.sum("host_docs")
    prior = hosts.agg(mean.alias("mean"), F.sum("host_docs").alias("docs"), F.count("*").alias("hosts"),
                      F.sum(F.col("host_failures") ** 2 / F.col("host_docs")).alias("squares"))
    # Weighted variance of the hosts' rates, less what binomial noise alone would give.
    between = (F.col("squares") / F.col("docs") - F.col("mean") ** 2
               - F.col("mean") * (1 - F.col("mean")) * F.col("hosts") / F.col("docs"))
    strength = F.when(between > 0, F.greatest(F.col("mean") * (1 - F.col("mean")) / between - 1, F.lit(1.0)))
    prior = prior.select("mean", F.least(F.coalesce(strength, F.col("docs")), F.col("docs")).alias("strength"))
    deviation = F.sqrt(F.col("mean") * (1 - F.col("mean")) / (F.col("strength") + 1))
    return (hosts.join(F.broadcast(prior))
            .select(host_column, "host_docs", "host_failures",
                    ((F.col("host_failures") + F.col("mean") * F.col("strength"))
                     / (F.col("host_docs") + F.col("strength"))).alias("host_rate"),
                    (F.col("mean") + 3 * deviation).alias("unusual_rate")))


def apply_quality_rules(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
    min_words: int = 20, max_repeat_percent: int = 30, sound_host_rate: float = 0.2, max_host_rate: float = 0.5,
) -> DataFrame:
    """Judge every document by its own rules and its host's shrunk failure rate.

    A host is rejected when its rate is unusual among the hosts of ``docs``. Up to
    ``sound_host_rate`` none is, however alike the others are, and above ``max_host_rate``
    all are, however many there are of them.

    Returns one row per input row: id and host, the features, ``base_failed``,
    ``host_rate``, ``host_limit`` and ``kept``. Null and empty texts have no words and fail.
    Documents without a host count as one host. Repeated rows count each time.
    """
    judged = stored(map_rows(docs, text_column, text_features, FEATURES, id_column, host_column).withColumn(
        "base_failed", (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))), "quality-features")
    limit = F.greatest(F.lit(sound_host_rate), F.least(F.lit(max_host_rate), "unusual_rate"))
    rates = host_rates(judged, host_column).select(F.col(host_column).alias("host"), "host_rate", limit.alias("host_limit"))
    return (judged.join(rates, F.col(host_column).eqNullSafe(F.col("host")), "left").drop("host")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= F.col("host_limit"))))
