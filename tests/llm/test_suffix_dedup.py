"""Test sparse suffix array deduplication against a brute-force sliding-window count."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.suffix_dedup import remove_repeated_substrings
from shelfcast.llm.suffixes import multikey_quicksort
from tests.llm.support import (
    documents,
    replace_words,
    generate_text,
    texts_by_id,
    with_edge_case_rows,
)
from tests.support import rows_of


def brute_force_dedup(rows, length):
    texts = {doc_id: text.encode() for doc_id, text in texts_by_id(rows).items()}
    counts = Counter(
        t[n : n + length] for t in texts.values() for n in range(len(t) - length + 1)
    )
    result = []
    for doc_id, text in sorted(texts.items()):
        duplicate_mask = bytearray(len(text))
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                duplicate_mask[n : n + length] = b"x" * length
        deduped = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(text),
                [m.span() for m in re.finditer(b"x+", duplicate_mask)],
                deduped,
            )
        )
    return result


@pytest.mark.parametrize("bucket_suffixes", [30_000, 25])
def test_removes_exactly_the_repeated_byte_spans(spark, bucket_suffixes):
    passage = generate_text(1, 70)
    at_min = generate_text(2, 60)[:200]
    below_min = generate_text(3, 60)[:199]
    rows = with_edge_case_rows(
        [
            *(
                f"{generate_text(n, n)} {passage} {generate_text(-n, 30)}"
                for n in range(10, 40)
            ),
            *(replace_words(passage, {n: "é"}) for n in (3, 35, 66)),
            *(
                f"<{at_min}>",
                f"[{at_min}]",
                f"<{below_min}>",
                f"[{below_min}]",
                at_min[:100],
                at_min[100:],
            ),
            *(
                "z" * 201,
                "y" * 200,
                "\0" * 450,
                "ab" * 300,
                f"{generate_text(4, 50)}|{generate_text(4, 50)}",
            ),
            generate_text(5, 30_000) + passage,
        ]
    )
    deduped_df = remove_repeated_substrings(
        documents(spark, rows), bucket_suffixes=bucket_suffixes
    )
    assert rows_of(deduped_df) == brute_force_dedup(rows, 200)


@pytest.mark.parametrize("length", [1, 13])
def test_detects_dense_random_repeats_across_bucket_boundaries(spark, length):
    rng = random.Random(length)
    rows = with_edge_case_rows(["".join(rng.choices("a\0", k=n)) for n in range(60)])
    deduped_df = remove_repeated_substrings(
        documents(spark, rows), length, bucket_suffixes=12
    )
    assert rows_of(deduped_df) == brute_force_dedup(rows, length)


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_repeated_substrings(documents(spark, []))) == []


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=11, max_size=11), max_size=30
    )
)
def test_multikey_quicksort_sorts_lexicographically(strings):
    matrix = np.array(strings, np.uint8).reshape(-1, 11)
    assert matrix[multikey_quicksort(matrix)].tolist() == sorted(strings)
