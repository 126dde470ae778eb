"""Tests for language identification against a reference naive Bayes model and on held-out documents."""

import math
import re
import tracemalloc
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from claimbook.llm import queries
from claimbook.llm.language import NgramHasher, identify_languages, train_language_model
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    random_text,
    sample,
    table,
    with_conflicting_columns,
)


def ngrams(text):
    normalized = re.sub(r"[\W\d_]", " ", f" {text} ".lower())
    candidates = (
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    )
    return [ngram for ngram in candidates if ngram != " " and "  " not in ngram]


def test_identifies_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in sample(sample_dir, "documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) and 0 < row.score <= 1
        for row in rows
    )
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.98
    )


def test_scores_match_reference_naive_bayes(spark):
    labelled = [("aa", "Abba cab"), ("aa", "bad, bad!"), ("zz", "dab Été")]
    model = train_language_model(
        table(spark, [(0, text, lang) for lang, text in labelled]), bucket_bits=20
    )
    counts = {
        lang: Counter(
            n for label, text in labelled if label == lang for n in ngrams(text)
        )
        for lang in ("aa", "zz")
    }
    vocabulary = {*counts["aa"], *counts["zz"]}

    def likelihood(text, lang):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        probabilities = [
            (counts[lang][ngram] + 0.1) / total
            for ngram in ngrams(text)
            if ngram in vocabulary
        ]
        return (math.prod(probabilities) * {"aa": 2, "zz": 1}[lang]) ** (1 / 4)

    for row in identify_languages(
        table(spark, enumerate(["ab", "ÉT 1 d", "dab a", "xyz"])), model
    ).collect():
        likelihoods = {lang: likelihood(row.text, lang) for lang in counts}
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), rel=1e-5
        )


def test_fit_is_mean_log_likelihood_ratio_against_uniform_buckets(spark):
    counts = Counter(ngrams("Abba cab, bad"))
    n_buckets = 1 << 20
    model = train_language_model(
        table(spark, [(0, "Abba cab, bad", "aa")] * 5000), bucket_bits=20
    )
    total = 5000 * counts.total() + 0.1 * n_buckets
    texts = table(spark, enumerate(["abba", "cab x", "xyz"]))
    for text, fit in texts.select("text", model.predict("text")["fit"]).collect():
        expected = fmean(
            math.log((5000 * counts[ngram] + 0.1) / total * n_buckets)
            for ngram in ngrams(text)
        )
        assert fit == pytest.approx(expected, rel=1e-5)


def test_rejects_unknown_scripts_and_accepts_sample_documents(spark, sample_dir):
    documents = queries.load(spark, sample_dir, "documents")
    model = train_language_model(documents.filter(~queries.is_held_out()))
    assert documents.filter(
        (model.predict("text")["fit"] < 1) & documents.text.rlike(r"\p{L}")
    ).isEmpty()
    scripts = (
        "абвгдежзиклмнопрст",
        "αβγδεζηθικλμνξοπρσ",
        "的一是不了人我在有他这中大来上",
    )
    unknown_df = table(
        spark,
        enumerate(
            random_text(seed, 40, letters) for letters in scripts for seed in range(10)
        ),
    )
    assert unknown_df.filter(model.accepts("text")).isEmpty()


def test_counts_are_independent_of_slab_boundaries(monkeypatch):
    texts = pa.array([" Ab\N{GOTHIC LETTER AHSA}中é  x1 " * 9, "", " a ", "b"])

    def count_ngrams():
        total = Counter()
        for rows, buckets, counts, _ in NgramHasher(4, 18).count(texts):
            total.update(dict(zip(zip(rows, buckets), counts)))
        return total

    expected = count_ngrams()
    for size in (1, 2, 7):
        monkeypatch.setattr("claimbook.llm.slabs.SLAB_BYTES", size)
        assert count_ngrams() == expected


@pytest.mark.parametrize("bits", [8, 22])
@pytest.mark.parametrize("shared_rows", [None, np.array([2, 1, 3, 0, 1, 2, 1])])
def test_counts_match_scalar_ngram_hashing(bits, shared_rows):
    def hash_to_bucket(ngram):
        hash_value = 0
        for character in ngram:
            symbol = 2 if character == " " else 2 * ord(character) + 1
            hash_value = (
                (hash_value ^ hash_value >> 15 ^ symbol) * 0x9E3779B1 % (1 << 32)
            )
        return hash_value >> (32 - bits)

    texts = [
        random_text(1, 300),
        None,
        "",
        "12 ?",
        "Été, a 中 b",
        random_text(1, 300),
        "x",
    ]
    row_texts = [
        (row, text or "")
        for row, text in zip(range(7) if shared_rows is None else shared_rows, texts)
    ]
    counts, rows_with_letters = Counter(), set()
    for part in NgramHasher(4, bits).count(
        pa.array([text and f" {text} " for text in texts]), shared_rows
    ):
        counts.update(dict(zip(zip(part.rows, part.buckets), part.counts)))
        rows_with_letters.update(part.lettered)
    assert counts == Counter(
        (row, hash_to_bucket(ngram))
        for row, text in row_texts
        for ngram in ngrams(text)
    )
    assert rows_with_letters == {row for row, text in row_texts if ngrams(text)}


def test_counting_does_not_hold_copies_of_all_ngrams():
    def measure_peak_bytes(text):
        texts = pa.array([text])
        tracemalloc.start()
        try:
            list(NgramHasher(4, 18).count(texts))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    text = "the same few words " * 5000
    total_hash_bytes = 4 * len(text) * np.dtype(np.uint32).itemsize
    assert measure_peak_bytes(text) - measure_peak_bytes("words") < 3 * total_hash_bytes


def test_preserves_edge_case_rows_and_marks_texts_without_letters_undetermined(spark):
    documents = with_conflicting_columns(
        table(spark, make_edge_case_documents()), "score", "lang_pred"
    )
    model = train_language_model(documents)
    rows = (
        identify_languages(documents, model)
        .withColumn("accepted", model.accepts("text"))
        .collect()
    )
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        assert all(row[name] == {"own": name} for name in CONFLICTING_COLUMNS)
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ([row.lang] if row.lang else model.languages)
            assert row.accepted == ("中文" not in row.text)
        else:
            assert (row.lang_pred, row.score, row.accepted) == ("und", 0, False)


def test_ties_resolve_to_first_language_and_size_capped_model_keeps_all_languages(
    spark, monkeypatch
):
    monkeypatch.setattr("claimbook.llm.language.MAX_MODEL_CELLS", 1 << 10)
    documents = table(spark, [(0, "same", lang) for lang in "cab"])
    model = train_language_model(documents)
    assert model.log_probabilities.value.shape == (3, 256)
    assert identify_languages(documents, model).first()[-2:] == (
        "a",
        pytest.approx(1 / 3),
    )
    assert documents.filter(model.accepts("text")).isEmpty()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(table(spark, []))
    assert identify_languages(table(spark, [(1, "words")]), model).first()[-2:] == (
        "und",
        0,
    )
    assert identify_languages(table(spark, []), model).collect() == []
