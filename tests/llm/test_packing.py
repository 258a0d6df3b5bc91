"""Tests for best-fit bin packing and for round-tripping documents through packed sequences."""

from collections import defaultdict

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.packing import (
    DEFAULT_COSTS,
    pack_best_fit,
    build_sequences,
    plan_packing,
)
from shelfcast.llm.tokenizer import SPLIT_PATTERN, Tokenizer, read_vocabulary
from tests.llm.support import documents, generate_text, texts_by_id, with_edge_case_rows
from tests.support import rows_of


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def encoders(vocabulary):
    reference = tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    return Tokenizer(vocabulary), reference.encode_ordinary


@settings(deadline=None)
@given(
    texts=st.lists(
        st.none() | st.text("as'1. \n\t\xa0\x1f\x85é語🙂", max_size=30), max_size=5
    )
)
def test_per_word_encoding_matches_tiktoken(encoders, texts):
    tokenizer, reference_encode = encoders
    expected = [reference_encode(text or "") for text in texts]
    column = pa.array(texts, pa.string())
    assert tokenizer.encode(column).to_pylist() == expected
    assert tokenizer.count(column).to_pylist() == list(map(len, expected))


def test_best_fit_selects_tightest_bin_across_capacities():
    assert pack_best_fit([11, 6, 2], {8: 8, 16: 20}) == ([0, 1, 1], [0, 0, 6], [16, 8])


def test_new_bin_uses_capacity_with_lowest_cost_per_token():
    assert pack_best_fit([4] * 4, {4: 5, 8: 9, 16: 20})[2] == [8, 8]
    assert pack_best_fit([4] * 4, {4: 5, 8: 9, 16: 17})[2] == [16]


def test_underfilled_bins_are_downsized():
    assert pack_best_fit([9, 9, 9], {10: 12, 16: 16})[2] == [10, 10, 10]


@given(st.lists(st.integers(1, 8192), max_size=60))
def test_bins_have_contiguous_offsets_and_minimal_capacity(lengths):
    bins, offsets, capacities = pack_best_fit(lengths, DEFAULT_COSTS)
    loads = [0] * len(capacities)
    for length, bin_id, offset in zip(lengths, bins, offsets):
        assert offset == loads[bin_id]
        loads[bin_id] += length
    assert capacities == [min(n for n in DEFAULT_COSTS if n >= load) for load in loads]


def test_packed_sequences_round_trip_all_documents(spark, vocabulary, encoders):
    rows = with_edge_case_rows(
        [*(generate_text(n, n % 50 + 1) for n in range(200)), generate_text(0, 9000)]
    )
    docs = documents(spark, rows)
    plan = plan_packing(docs, vocabulary, {32: 40, 128: 136, 256: 300}, pool_pieces=100)
    assert rows_of(plan.filter("sequence_id IS NULL"), "doc_id", "n_tokens") == [
        (199, 0),
        (200, 0),
    ]
    sequences = build_sequences(docs, plan, vocabulary).collect()
    chunks_by_doc = defaultdict(dict)
    for row in sequences:
        assert len(row.token_ids) <= row.capacity
        ends = [*row.offsets[1:], None]
        for doc_id, start, offset, end in zip(
            row.doc_ids, row.token_starts, row.offsets, ends
        ):
            chunks_by_doc[doc_id][start] = row.token_ids[offset:end]
    unpacked = {
        key: [n for pos in sorted(chunks) for n in chunks[pos]]
        for key, chunks in chunks_by_doc.items()
    }
    assert unpacked == {
        key: encoders[1](text) for key, text in texts_by_id(rows).items() if text
    }
    assert sum(len(row.token_ids) for row in sequences) > 0.97 * sum(
        r.capacity for r in sequences
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert rows_of(plan_packing(documents(spark, []), vocabulary)) == []
