"""Corpus jobs over a folder of tables: each reads whole tables and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.fingerprints import fingerprint_edits
from tickerflow.llm.language_id import identify_languages, train_language_model
from tickerflow.llm.language_model import score_texts, train_model
from tickerflow.llm.mixing import mix_sources
from tickerflow.llm.ngram_join import near_duplicates
from tickerflow.llm.pieces import encode_pieces
from tickerflow.llm.quality_rules import apply_quality_rules
from tickerflow.llm.repeated_passages import remove_repeats
from tickerflow.llm.secrets import KNOWN_FORMS, secret_spans
from tickerflow.llm.token_files import read_token_files, write_token_files
from tickerflow.llm.wrapper_induction import extract_main_text


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the rules for length and repetition and come from a sound host."""
    return apply_quality_rules(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate", "host_limit")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all texts as token id files, read them back, and list every document's place and checksum."""
    files = write_token_files(_table(spark, tables_dir, "documents"), _tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, files).withColumnRenamed("id", "doc_id")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("passes")).alias("taken"))


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all texts into pieces of a public vocabulary and check that decoding restores them."""
    return encode_pieces(_table(spark, tables_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is never learned from."""
    docs = _table(spark, tables_dir, "documents")
    model_file = _tokenizer_file("piece_bpe_32k.model")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out), model_file)
    return identify_languages(docs, model, model_file).withColumn("held_out", held_out)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all texts and half-replaced copies, to see how well likeness follows an edit."""
    return fingerprint_edits(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages, by what the pages of each host have in common."""
    return extract_main_text(_table(spark, tables_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose sets of word triples are equal to nine tenths."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that stand elsewhere too."""
    return remove_repeats(_table(spark, tables_dir, "documents")).withColumnRenamed("kept", "text")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all texts with a model of nine tenths of them, to compare texts it has and has not seen."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    return score_texts(docs, train_model(docs.where(~held_out))).withColumn("held_out", held_out)


def secrets_in_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the documents hold credentials: counts for each known form, and all places as text."""
    found = _table(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    known = [kind for kind, *_ in KNOWN_FORMS]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, known),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(known))), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
