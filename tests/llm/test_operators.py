"""Corpus operators on small tables made up here, held against plain statements of their rules."""

import os
import zlib

import numpy as np
import pytest

from tickerflow.llm.elias_fano import EliasFano, encode
from tickerflow.llm.fingerprints import BINS, PROBES, ROUNDS, fingerprint_edits
from tickerflow.llm.language_id import identify_languages, train_language_model
from tickerflow.llm.language_model import score_texts, train_model
from tickerflow.llm.mixing import mix_sources, source_targets
from tickerflow.llm.ngram_join import near_duplicates
from tickerflow.llm.pieces import encode_pieces
from tickerflow.llm.quality_rules import apply_quality_rules, text_features
from tickerflow.llm.repeated_passages import remove_repeats
from tickerflow.llm.token_files import read_token_files, write_token_files
from tickerflow.llm.wrapper_induction import extract_main_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdeé"), 4)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up texts: copies, a shared passage, nulls, odd characters, repeated rows and ids.
    base, passage = words(1, 300), words(2, 120)
    texts = [base, base, base + " new end", words(3, 200) + passage + words(4, 90), passage + words(5, 200), None, "", " \n ",
             "one two", "ONE two", "🙂 ▁ é\tz\n\nq", "a" * 1500]
    rows = [(i, t, "en" if i % 2 else "fr", None if i == 3 else f"s{i % 3}", 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def model_dir():
    return os.environ["TOKENIZER_DIR"]


def test_elias_fano_finds_values_and_successors():
    values = np.sort(np.random.default_rng(3).integers(0, 1 << 50, 5000, np.uint64))
    coded = EliasFano(np.frombuffer(encode(values), np.uint8))
    assert (coded.get(np.arange(5000)) == values).all()
    asked = np.concatenate((values, values + np.uint64(1), np.array([0, 1 << 63], np.uint64)))
    assert (coded.successor(asked) == np.searchsorted(values, asked)).all()
    assert EliasFano(np.frombuffer(encode(values[:0]), np.uint8)).successor(values[:3]).tolist() == [0, 0, 0]


def test_any_full_bin_reaches_all_empty_ones():
    for start in range(BINS):
        full = {start}
        for _ in range(ROUNDS):
            full |= {i for i in range(BINS) if any((i * m + a) // 65536 % BINS in full for m, a in PROBES)}
        assert len(full) == BINS


def test_fingerprints_of_equal_and_unlike_texts(docs):
    rows = {(r.doc_id, r.n_chars): r for r in fingerprint_edits(docs).collect()}
    by_id = {k[0]: r for k, r in rows.items()}
    assert by_id[0].fingerprint == by_id[1].fingerprint and len(by_id[0].fingerprint) == 2 * BINS
    assert by_id[5].fingerprint == by_id[6].fingerprint == ""
    assert by_id[1].near_next > 0.9 and by_id[3].near_next < 0.6


def test_quality_features_and_missing_hosts(docs):
    assert text_features(b"a b\na b\n*") == (5, 5, 1, 1, 0)
    assert text_features(b"a b c d e f g h " * 2)[4] == 16
    rows = apply_quality_rules(docs).collect()
    assert len(rows) == docs.count() and all(r.host_rate is not None for r in rows)


def test_token_files_hold_the_tokenizers_ids(spark, docs, model_dir):
    from tokenizers import Tokenizer

    path = os.path.join(model_dir, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts with the strings of special tokens, whole, in capitals and in part.
    special = ["one <|endoftext|> two", "<|endoftext|>", "É<|startoftext|>'s<|endoftext|><|endoftext|>!A", "<|ENDOFTEXT|> <|endoftext| >",
               "é!<|endoftext|>\u0338 x<|startoftext|>Y "]
    docs = docs.unionByName(docs.sparkSession.createDataFrame(list(enumerate(special, 100)), "doc_id long, text string"), True)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = sorted(read_token_files(spark, write_token_files(docs, path)).collect(), key=lambda r: r.start)
    start = 0
    for r in rows:
        ids = [*tokenizer.encode(texts[r.id], add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_pieces_have_the_vocabularys_own_ids_and_decode(docs, model_dir):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(model_dir, "piece_bpe_32k.model")
    # Made-up texts with runs of spaces and line breaks, pieces that hold a carriage return, and characters without a piece.
    rng = np.random.default_rng(7)
    odd = ["".join(rng.choice(list("aabeinrst   \r\n\t;(){}'03é漢🙂\x00"), n)) for n in range(200)]
    odd += [" ", "  ", " a", "a ", "();\r\n", "a" * 5000, " " * 5000]
    more = docs.sparkSession.createDataFrame(list(enumerate(odd, 100)), "doc_id long, text string")
    docs = docs.unionByName(more, True)
    rows, library = encode_pieces(docs, path).collect(), SentencePieceProcessor(model_file=path)
    assert len(rows) == docs.count() and all(r.round_trip and r.n_tokens == len(r.ids) for r in rows)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    # The character that stands for spaces in piece names is spelled in bytes here, or decoding would lose it.
    assert all(r.ids == library.encode(texts[r.doc_id]) for r in rows if "▁" not in texts[r.doc_id])


def test_languages_without_letters_are_undetermined(docs, model_dir):
    path = os.path.join(model_dir, "piece_bpe_32k.model")
    rows = {r.doc_id: r for r in identify_languages(docs, train_language_model(docs, path), path).collect()}
    assert [rows[i].lang_pred for i in (5, 6, 7)] == ["und"] * 3 and rows[0].lang_pred in ("en", "fr")


def test_repeats_are_removed_everywhere(docs):
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert rows[0].n_removed == rows[0].n_bytes and rows[11].n_removed == 1500
    assert rows[4].n_spans == 1 and 590 < rows[4].n_removed < rows[4].n_bytes
    assert rows[5].n_removed == rows[8].n_removed == 0


def test_near_duplicates_form_groups(docs):
    rows = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert rows[0] == rows[1] == rows[2] == 0 and rows[9] == 8
    assert [rows[i] for i in (3, 4, 5, 6, 7, 11)] == [3, 4, 5, 6, 7, 11]


def test_model_prefers_texts_it_has_seen(docs):
    rows = {r.doc_id: r for r in score_texts(docs, train_model(docs)).collect()}
    assert rows[5].n_tokens == rows[6].n_tokens == 1 and rows[0].n_tokens == rows[0].n_known == 301
    assert rows[0].score > rows[0].base_score


def test_model_scores_what_it_saw_once_after_one_and_two_words(spark):
    trained = ["a b c", "x b d", "a e"]
    # Counted by hand: N tokens with ends, each share less the discount, the rest to shorter contexts.
    runs = [["", "", *t.split(), ""] for t in trained]

    def chance(context, word):
        if context is None:
            return (sum(r[2:].count(word) for r in runs) + 0.1) / (11 + 0.1 * 8)
        after = [r[i] for r in runs for i in range(2, len(r)) if tuple(r[i - len(context):i]) == context]
        shorter = chance(context[1:] or None, word)
        return max(0, after.count(word) - 0.75) / len(after) + 0.75 * len(set(after)) / len(after) * shorter if after else shorter

    asked = ["a b c", "x b c", "a d", "b", ""]
    rows = score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"),
                       train_model(spark.createDataFrame([(t,) for t in trained], "text string"))).collect()
    for r in rows:
        run = ["", "", *asked[r.doc_id].split(), ""]
        expected = sum(np.log10(chance((run[i - 2], run[i - 1]), run[i])) for i in range(2, len(run)))
        assert r.score == pytest.approx(expected, abs=0.002)


def test_mix_meets_targets(docs):
    assert source_targets({"a": 10, "b": 100, None: 100}, lambda i: (5, 2, 1)[i], 210, 2) == {"a": 20.0, "b": 380 / 3, None: 190 / 3}
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.passes <= 2 and (r.size or not r.passes) for r in rows)


def test_main_text_of_pages(spark):
    page = ('<html><body><nav><a>Menu {0}</a></nav><div class="ad">Buy {0}</div><article><h1>Title {0}</h1>'
            "<p>First &amp;  <b>bold</b>\n{0}<p>Second {0}</article><footer>End</footer></body></html>")
    pages = spark.createDataFrame([(i, "http://h.example/" + str(i), page.format(i)) for i in range(6)] + [(6, None, None)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    assert rows[2] == "Title 2\nFirst & bold 2\nSecond 2" and rows[6] == ""


def test_copies_of_an_article_are_not_template(spark):
    page = ('<html><body><nav><a>Menu {0}</a></nav><article><h1>Title {1}</h1><p>Words of {1}</p><p>Sign up here</p></article></body></html>')
    articles = [0] * 9 + [1, 2, 3, 4, 5]
    pages = [(i, f"http://h.example/{i}", page.format(i, a)) for i, a in enumerate(articles)]
    pages += [(i, f"http://small.example/{i}", page.format(i, 7)) for i in range(20, 26)]
    rows = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [rows[i] for i in range(14)] == [f"Title {a}\nWords of {a}" for a in articles]
    assert {rows[i] for i in range(20, 26)} == {"Title 7\nWords of 7\nSign up here"}


@pytest.mark.parametrize("job", [fingerprint_edits, apply_quality_rules, remove_repeats, near_duplicates])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
