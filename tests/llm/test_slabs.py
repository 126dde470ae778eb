"""Tests that slabs cover every byte of every text exactly once."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.llm.slabs import split_batches_by_size, slabs

TEXTS = st.lists(st.none() | st.text("aé中\N{HOSPITAL} ", max_size=12), max_size=8)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 20), st.integers(0, 9))
def test_slabs_concatenate_to_original_texts(texts, size, context):
    rebuilt = [""] * len(texts)
    for slab in slabs(pa.array(["sliced away", *texts]).slice(1), size, context):
        assert slab.lead <= context and len(slab.data) - slab.lead < size + 4
        assert rebuilt[slab.rows.start].endswith(str(slab.data[: slab.lead], "utf-8"))
        for row, start, end in zip(
            range(len(texts))[slab.rows], slab.offsets, slab.offsets[1:]
        ):
            rebuilt[row] += str(slab.data[max(start, slab.lead) : end], "utf-8")
    assert rebuilt == [text or "" for text in texts]


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_size_limited_batches_do_not_split_rows(texts, size):
    batches = split_batches_by_size(
        [pa.record_batch({"text": pa.array(texts, pa.string())})], "text", size
    )
    parts = [batch["text"].to_pylist() for batch in batches]
    assert sum(parts, []) == texts
    assert all(
        len(part) == 1 or len("".join(filter(None, part)).encode()) <= size
        for part in parts
    )
