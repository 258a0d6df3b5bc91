"""Test SimHash and Hamming search against Python references, and detection of injected leaks."""

import random
import re

import pytest
from pyspark.sql.functions import transform

from shelfcast.llm import simhash
from shelfcast.llm.decontamination import flag_contamination, find_leaks
from tests.llm.support import (
    documents,
    replace_words,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import rows_of, written_plans


def benchmark(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def test_fingerprints_equal_bitwise_majority_of_word_hashes(spark):
    rows = [
        (1, generate_text(1, 4200).split()),
        (2, ["same"] * 4300),
        (3, ["few"] * 3),
        (4, []),
    ]
    texts = spark.createDataFrame(rows, "id int, words array<string>")
    word_hashes = transform("words", lambda _, position: simhash.word_hash(position))
    hashes_by_id = dict(texts.select("id", word_hashes).collect())

    def bitwise_majority(values):
        return sum(
            1 << b
            for b in range(60)
            if 2 * sum(v >> b & 1 for v in values) > len(values)
        )

    expected = [
        (doc_id, start, length, bitwise_majority(values[start : start + length]))
        for doc_id, values in hashes_by_id.items()
        for length in (4, 12)
        for start in range(0, len(values) - length, 4)
    ]
    windows = simhash.window_fingerprints(texts, 4, [4, 12])
    assert rows_of(windows) == sorted(expected)


@pytest.mark.parametrize(
    ("radius", "blocks", "broadcast_rows"), [(7, 4, 10**6), (6, 7, 0)]
)
def test_hamming_join_finds_all_pairs_within_radius(
    spark, monkeypatch, radius, blocks, broadcast_rows
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(0)
    indexed = [rng.getrandbits(60) for _ in range(40)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(60), n % 10)) for n in range(400)
    ]
    probes = {indexed[n // 10] ^ mask for n, mask in enumerate(flip_masks)}
    windows, index = (
        spark.createDataFrame(
            [(8, value) for value in values], "length int, fingerprint long"
        )
        for values in (probes, indexed)
    )
    result = simhash.join_within_hamming_radius(windows, index, radius, blocks)
    expected = {
        (a, b) for a in probes for b in indexed if (a ^ b).bit_count() <= radius
    }
    assert set(rows_of(result, "fingerprint", "near")) == expected


def test_flags_injected_items_at_every_alignment_without_false_positives(spark):
    items = {
        n: generate_text(100 + n, num_words)
        for n, num_words in enumerate([7, 14, 37, 64])
    }
    contaminated = [
        (
            n,
            f"{generate_text(offset, offset)} {item} {generate_text(-offset, offset % 2 * 20)}",
        )
        for n, item in items.items()
        for offset in range(5)
    ]
    contaminated += [
        (2, items[2].upper().replace(" ", " |\n")),
        (
            3,
            f"{generate_text(7, 11)} {replace_words(items[3], {57: 'other'})} {generate_text(8, 11)}",
        ),
        *(
            (3, replace_words(items[3], {pos: word}))
            for pos in (20, 32)
            for word in ("", "x", "x y")
        ),
        (3, " ".join(items[3].split()[10:])),
        (2, f"{generate_text(9, 4080)} {items[2]} {generate_text(10, 30)}"),
        (1, f"{generate_text(11, 40_000)} {items[1]}"),
    ]
    words = items[2].split()
    clean = [generate_text(12, 500), " ".join(words[:20]), " ".join(reversed(words))]
    rows = with_edge_case_rows([text for _, text in contaminated] + clean)
    all_items = [
        *items.items(),
        (0, items[0]),
        (8, None),
        (9, "ka lo"),
        (None, clean[0]),
    ]
    with written_plans() as plans:
        result = flag_contamination(documents(spark, rows), benchmark(spark, all_items))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
    expected = [(True, [n]) for n, _ in contaminated] + [(False, [])] * (len(clean) + 4)
    assert [row[1:3] for row in rows_of(result)] == expected


def test_template_shared_by_all_items_is_not_flagged(spark):
    template = generate_text(1, 36)
    items = benchmark(
        spark, [(n, f"{template} q{n} {generate_text(n + 2, 7)}") for n in range(30)]
    )
    rows = [
        (1, f"{template} {generate_text(99, 30)}"),
        (2, f"x {template} q5 {generate_text(7, 7)}"),
    ]
    docs = documents(spark, rows)
    assert rows_of(find_leaks(docs, items), "doc_id", "item_id", "similarity") == [
        (2, 5, 1.0)
    ]


def test_only_search_stage_shuffles_full_corpus(spark, home):
    rows = [(n, generate_text(n, 30)) for n in range(50)]
    documents(spark, rows).write.parquet(home)
    with written_plans() as plans:
        leaks = find_leaks(
            spark.read.parquet(home), benchmark(spark, [(1, rows[7][1])])
        )
    assert rows_of(leaks) == [(7, 1, 0, 1.0)]
    scan_to_shuffle_pattern = (
        r"ReadSchema: struct<doc_id:bigint,text:string>(.*?)\) Exchange"
    )
    pre_shuffle_plans = re.findall(scan_to_shuffle_pattern, "".join(plans), re.DOTALL)
    assert ["might_contain" in plan for plan in pre_shuffle_plans] == [False, True]


def test_duplicate_ids_use_max_text_and_nulls_are_not_flagged(spark):
    item = generate_text(1, 20)
    contaminated = [
        (1, item),
        (1, item),
        (2, f"z {item}"),
        (2, "a"),
        (3, item),
        (3, None),
    ]
    clean = [(4, f"a {item}"), (4, "z"), (5, None), (6, ""), (None, item)]
    items = benchmark(spark, [(9, item)])
    leaks = find_leaks(documents(spark, contaminated + clean), items)
    assert rows_of(leaks) == [(1, 9, 0, 1.0), (2, 9, 0, 1.0), (3, 9, 0, 1.0)]
    assert rows_of(find_leaks(documents(spark, clean), items)) == []


def test_empty_inputs_have_no_leaks(spark):
    rows = [(1, generate_text(1, 20))]
    assert rows_of(find_leaks(documents(spark, []), benchmark(spark, rows))) == []
    result = flag_contamination(documents(spark, rows), benchmark(spark, []))
    assert rows_of(result) == [(1, False, [], None)]
