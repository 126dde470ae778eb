"""Tests for span deduplication against a brute-force search over all runs of consecutive sentences."""

import random

import pytest

from claimbook.llm import queries
from claimbook.llm.repeated_spans import (
    RunThresholds,
    drop_repeated_spans,
    remove_repeated_spans,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    random_text,
    sample,
    table,
    with_conflicting_columns,
)


def reference_deduplicate_spans(documents, thresholds):
    """Yield each document's joined sentences, omitting any previously seen run that meets the length thresholds."""
    seen = set()
    for sentences in documents:
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                run = tuple(
                    tuple(sentence.split()) for sentence in sentences[start:end]
                )
                n_words = sum(map(len, run))
                is_eligible = n_words >= thresholds.long_words or (
                    len(run) >= thresholds.sentences and n_words >= thresholds.words
                )
                if is_eligible and run in seen:
                    removed.update(range(start, end))
                seen.add(run)
        yield "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )


@pytest.mark.parametrize("length", [RunThresholds(3, 1, 99), RunThresholds(3, 7, 9)])
def test_span_removal_matches_brute_force_search(spark, scattered, length):
    rng = random.Random(0)
    sentence_pool = [
        "Já. ",
        "Já.\n\n",
        "No 1.5  b! ",
        "line\n",
        'he said "so?" ',
        "中文。",
        "a b c d e f. ",
        "a " * 8 + "i. ",
    ]
    documents = [
        rng.choices(sentence_pool, [4, 4, 4, 4, 4, 4, 2, 1], k=rng.randrange(12))
        for _ in range(80)
    ]
    rows = [(doc_id, "".join(sentences)) for doc_id, sentences in enumerate(documents)]
    expected = [
        (n, deduped, len(text) - len(deduped))
        for (n, text), deduped in zip(
            rows, reference_deduplicate_spans(documents, length)
        )
    ]
    result = remove_repeated_spans(table(spark, rng.sample(rows, len(rows))), length)
    assert_same_rows(result.select("doc_id", "text", "n_removed_chars"), expected)
    assert 20 < sum(row[2] > 0 for row in expected) < 70


def random_unique_words(rng, n_words, marks):
    """Generate unique random words, a few of which end in one of the given punctuation marks."""
    suffixes = rng.choices(["", *marks], [25, *(1 for _ in marks)], k=n_words)
    return [f"é{rng.getrandbits(48):x}{suffix} " for suffix in suffixes]


@pytest.mark.parametrize("marks", ["", ",.\n"])
def test_detects_repeated_fifty_word_spans_at_any_offset(spark, scattered, marks):
    rng = random.Random(1)
    margin = RunThresholds().clause_words
    passages = [random_unique_words(rng, 50, marks) for _ in range(100)]
    parts = [
        (
            random_unique_words(rng, n % 37, marks),
            passages[n % 100],
            random_unique_words(rng, n % 31, marks),
        )
        for n in range(300)
    ]
    rows = [
        (doc_id, "".join(prefix + passage + suffix))
        for doc_id, (prefix, passage, suffix) in enumerate(parts)
    ]
    result = sorted(
        remove_repeated_spans(table(spark, rng.sample(rows, len(rows)))).collect()
    )
    assert [row[:2] for row in result[:100]] == rows[:100]
    for row, (prefix, passage, suffix) in zip(result[100:], parts[100:], strict=True):
        offsets = range(margin + 1)
        assert row.text in {
            "".join(prefix + passage[:a] + passage[50 - b :] + suffix)
            for a in offsets
            for b in offsets
        }


def test_spans_are_disjoint_and_independent_of_batch_size(spark, monkeypatch):
    first = random_text(1, 60)
    second = random_text(2, 30)
    unique_text = "Só aqui. "
    documents = table(
        spark,
        [
            (1, first),
            (2, second),
            (3, f" {first}\n{second} {unique_text}{first}"),
            (4, "ha " * 500),
        ],
    )
    gap_start = len(first) + len(second) + 3
    spans = [
        (0, gap_start),
        (
            gap_start + len(unique_text.encode()),
            gap_start + len(unique_text.encode()) + len(first),
        ),
    ]
    expected = [
        (1, first, []),
        (2, second, []),
        (3, unique_text, spans),
        (4, "ha ", [(3, 1500)]),
    ]
    for batch_bytes in (1, 1 << 20):
        monkeypatch.setattr("claimbook.llm.repeated_spans._BATCH_BYTES", batch_bytes)
        result = remove_repeated_spans(documents.coalesce(1)).select(
            "doc_id", "text", "removed_spans"
        )
        assert sorted(result.collect()) == expected


def test_deduplicates_frequent_passage_and_preserves_edge_case_rows(spark, scattered):
    passage = random_text(99, 54)
    passage_rows = [
        (100 + n, f"{random_text(100 + n, 12)}\n{passage} {random_text(300 + n, 6)}")
        for n in range(60)
    ]
    rows = [*make_edge_case_documents(), *passage_rows, (None, passage)]
    result = remove_repeated_spans(
        with_conflicting_columns(table(spark, rows), "n_removed_chars")
    ).collect()
    deduped_rows = [
        (doc_id, text.replace(f"{passage} ", "")) for doc_id, text in passage_rows[1:]
    ]
    expected = [
        *(row[:2] for row in make_edge_case_documents()),
        passage_rows[0],
        *deduped_rows,
        (None, ""),
    ]
    assert_same_rows([row[:2] for row in result], expected)
    assert all(
        row[name] == {"own": name} for row in result for name in CONFLICTING_COLUMNS
    )
    assert all(bool(row.removed_spans) == (row.n_removed_chars > 0) for row in result)


def test_drops_only_fully_duplicated_documents(spark):
    rows = [
        (1, random_text(0, 18)),
        (2, f"\n{random_text(0, 18)}\n"),
        (3, ""),
        (4, None),
    ]
    assert_same_rows(
        drop_repeated_spans(table(spark, rows)),
        [(*rows[n], None, None) for n in (0, 2, 3)],
    )
    assert remove_repeated_spans(table(spark, [])).collect() == []


def test_empties_later_duplicates_in_sample(spark, sample_dir):
    result = {
        row.doc_id: row
        for row in queries.texts_without_repeats(spark, sample_dir).collect()
    }
    seen = set()
    for document in sorted(
        sample(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        text, row = document["text"], result.pop(document["doc_id"])
        assert len(row.text) + row.n_removed_chars == len(text)
        assert row.text == "" or text not in seen or len(text.split()) < 25
        seen.add(text)
    assert not result
