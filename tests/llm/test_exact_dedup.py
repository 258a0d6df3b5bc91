"""Test quotient filters and exact deduplication against plain Python references."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.exact_dedup import exact_duplicates
from shelfcast.llm.quotient_filter import QuotientFilter
from tests.llm.support import documents, generate_text, texts_by_id, with_edge_case_rows
from tests.support import rows_of


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 1023), max_size=60), min_size=1, max_size=4))
def test_merging_filters_of_any_size_is_lossless(partitions):
    arrays = (np.array(values, np.int64) for values in partitions)
    serialized = (
        QuotientFilter.of(values, np.ones_like(values), 10).to_row()
        for values in arrays
    )
    merged = QuotientFilter.merged(map(QuotientFilter.from_row, serialized), 10)
    assert list(zip(*merged.entries())) == sorted(Counter(sum(partitions, [])).items())


@pytest.mark.parametrize("fingerprint_bits", [60, 2])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    long_text = generate_text(0, 200_000)
    rows = with_edge_case_rows(
        [
            *(generate_text(n, 5) for n in range(30)),
            *["a common text"] * 40,
            *(
                "é b",
                "éb \x0b",
                "é  b",
                "É b",
                "é\xa0b",
                long_text,
                long_text + "\r\n",
                long_text + ".",
            ),
        ]
    )
    texts = texts_by_id(rows)
    normalized = {
        doc_id: re.sub("[\x20\x09-\x0d]", "", text) for doc_id, text in texts.items()
    }
    expected = []
    for doc_id, normalized_text in normalized.items():
        group = [
            other_id for other_id in texts if normalized[other_id] == normalized_text
        ]
        keep_id = min(group, key=lambda other_id: (-len(texts[other_id]), other_id))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected.append((doc_id, keep_id, len(group), doc_id == keep_id, digest))
    assert (
        rows_of(exact_duplicates(documents(spark, rows), fingerprint_bits)) == expected
    )


def test_different_texts_with_same_id_are_grouped_separately(spark):
    rows = [(1, "a"), (1, "b"), (2, "a "), (3, "b"), (3, "b")]
    result = rows_of(
        exact_duplicates(documents(spark, rows)), "doc_id", "keep_id", "group_size"
    )
    assert result == [(1, 1, 2), (1, 2, 2), (2, 2, 2), (3, 1, 2)]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(exact_duplicates(documents(spark, []))) == []
