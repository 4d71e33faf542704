"""Stages of the corpus pipeline on texts made up here."""

import corpus_pipeline


def documents(spark, texts):
    rows = [(i, t, "en", "made up", len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def numbered(word, n):
    return " ".join(f"{word}{i}" for i in range(n))


def test_a_copy_with_some_new_text_is_removed(spark):
    text = numbered("w", 200)
    docs = documents(spark, [text, f"{text} {numbered('new', 30)}", f"{text} {numbered('more', 80)}"])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_texts_are_shuffled_once_to_keep_one_of_each_group(spark):
    texts = [(1, "a b"), (1, "a b"), (1, "c d"), (2, "a b"), (3, None), (3, None), (None, "e f"), (None, "e f")]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in texts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
        assert kept._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2  # texts, and ids to keep
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(1, "a b"), (1, "c d"), (3, None), (None, "e f")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_passages_of_over_fifty_words_are_cut_however_short_the_words(spark):
    short, fifty = " ".join("abcdefghijklmnopq"[i * i % 17] for i in range(51)), numbered("fifty", 50)
    texts = [f"{numbered(f'{k}x', 70)} {short} {numbered(f'{k}y', 40)} {fifty} {numbered(f'{k}z', 9)}" for k in "rst"]
    texts += [short, f"{short} end"]
    found = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "").collect()}
    assert {i: t.split() for i, t in found.items()} == {i: t.replace(short, "").split() for i, t in enumerate(texts)}
