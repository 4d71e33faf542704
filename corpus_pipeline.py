"""The corpus pipeline: from raw documents to token ids, one written stage after another."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.language_id import UNDETERMINED, identify_languages, train_language_model
from tickerflow.llm.mixing import mix_sources
from tickerflow.llm.ngram_join import near_duplicates
from tickerflow.llm.pieces import encode_pieces
from tickerflow.llm.repeated_passages import remove_repeats
from tickerflow.llm.texts import recorded_tables, remove_recorded, stored

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.5
NEAR_COPY = {"words": 5, "percent": 80}  # shared runs of five words that make two texts near copies
PASSAGE_WORDS = 51  # passages of over 50 words must not repeat


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_working_tables: list[str] = []  # what the latest stage has put into the shared folder to work with


def stage(function: Stage) -> Stage:
    """A stage first removes the working tables of the one before it, whose result must have been written by then."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        remove_recorded(spark, _working_tables)
        with recorded_tables(_working_tables):
            return function(spark, docs, sf_dir)

    return run_stage


def _model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@stage
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose language cannot be told; ``lang`` becomes the language found."""
    model = train_language_model(docs, _model_file())
    found = identify_languages(docs, model, _model_file(), carry=("text", "source", "n_chars"))
    known = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return known.withColumnRenamed("lang_pred", "lang").select(*COLUMNS)


@stage
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = near_duplicates(docs, **NEAR_COPY)
    # Texts move once: rows dealt by "place" serve the join and the search for equal rows, null ids included.
    place = F.xxhash64("doc_id").alias("place")
    first = groups.where(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(place)
    kept = docs.select("*", place, F.xxhash64("text").alias("key")).join(first, "place", "left_semi")
    return kept.dropDuplicates(["place", "key"]).select(*COLUMNS)


@stage
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that stand in the corpus more than once. A null text becomes an empty one."""
    cut = remove_repeats(docs, words=PASSAGE_WORDS, carry=("lang", "source")).withColumnRenamed("kept", "text")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


@stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of words."""
    mix = (mix_sources(docs).where("passes > 0")
           .select(F.col("doc_id").alias("mixed"), "text_hash", "passes").dropDuplicates(["mixed", "text_hash"]))
    taken = docs.join(mix, F.col("doc_id").eqNullSafe(F.col("mixed")) & (F.xxhash64("text") == F.col("text_hash")))
    return taken.withColumn("pass", F.explode(F.sequence(F.lit(1), "passes"))).select(*COLUMNS)


@stage
def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every text of the mix."""
    return encode_pieces(docs, _model_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", cut_repeated_passages),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stored(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
