"""Test exact, near-duplicate and substring deduplication and benchmark decontamination against brute force."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations, groupby

import pytest

from tests.llm.support import (
    edge_case_texts,
    collect_by_id,
    replace_random_words,
    generate_text,
    get_shingles,
    table,
    split_words,
)
from tests.support.compare import collect_rows
from tillwise.functions.literals import create_literal_df
from tillwise.llm import (
    decontamination,
    exact_dedup,
    jaccard,
    ordered_sets,
    packets,
    repeats,
)
from tillwise.sources.tables import save_table

ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}


def expected_duplicates(texts):
    normalized = {
        doc_id: (text or "").encode().lower() for doc_id, text in texts.items()
    }
    groups = {
        doc_id: [other_id for other_id in texts if normalized[other_id] == text]
        for doc_id, text in normalized.items()
    }
    return {
        doc_id: (max(group), len(group), max(group) == doc_id)
        for doc_id, group in groups.items()
    }


def verdicts(rows_by_id):
    return {
        doc_id: (row["keep_id"], row["group_size"], row["kept"])
        for doc_id, row in rows_by_id.items()
    }


def test_exact_dedup_keeps_largest_id(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGESTS_PER_SHARD", 10)
    texts = {
        doc_id: "Hot text" if doc_id % 3 == 0 else generate_text(doc_id // 4, 5)
        for doc_id in range(200)
    }
    texts |= {
        200: "é",
        201: "É",
        202: "HOT TEXT",
        203: "Hot  text",
        **edge_case_texts(),
    }
    results = collect_by_id(exact_dedup.find_duplicates_within(table(spark, texts)))
    assert verdicts(results) == expected_duplicates(texts)
    assert results[202]["text_sha256"] == sha256(b"hot text").hexdigest()
    assert {row["in_history"] for row in results.values() if not row["kept"]} == {
        True,
        False,
    }


def test_incremental_dedup_prefers_history_over_new_batch(spark, tmp_path):
    history_df = table(spark, {1: "old", 2: "OLD", 3: "other"})
    index = save_table(exact_dedup.build_index(history_df), str(tmp_path / "index"))
    results = collect_by_id(
        exact_dedup.find_duplicates(
            table(spark, {10: "Old", 11: "new", 12: "NEW"}), history_df, index
        )
    )
    assert verdicts(results) == {
        10: (2, 1, False),
        11: (12, 2, False),
        12: (12, 2, True),
    }


def test_hash_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    length_digest_expr = "unhex(sha2(string(length(text)), 256)) AS digest"
    monkeypatch.setattr(
        exact_dedup,
        "_digests",
        lambda docs: docs.selectExpr("doc_id", length_digest_expr),
    )
    texts = dict(enumerate(["ab", "xyz", "XYZ", "abc", "AB", "cd", "ef", "CD"]))
    assert verdicts(
        collect_by_id(
            exact_dedup.find_duplicates_within(table(spark, texts, untidy=False))
        )
    ) == expected_duplicates(texts)


def expected_groups(texts, width, percent):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in texts}
    for id_a, id_b in combinations(texts, 2):
        overlap = len(shingles[id_a] & shingles[id_b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[id_a]) + len(shingles[id_b]) - overlap
        ):
            min_root, max_root = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {
        doc_id: {"n_shingles": len(shingles[doc_id]), "component_id": roots[doc_id]}
        for doc_id in texts
    }


@pytest.mark.parametrize(
    ("width", "percent", "sets_per_tile"), [(4, 85, 1000), (5, 80, 5)]
)
def test_near_duplicate_groups_match_all_pairs_comparison(
    spark, monkeypatch, width, percent, sets_per_tile
):
    monkeypatch.setattr(jaccard, "SETS_PER_TILE", sets_per_tile)
    monkeypatch.setattr(packets, "FAN_OUT", sets_per_tile)
    monkeypatch.setattr(ordered_sets, "TEXT_BYTES_PER_SHARD", 10_000)
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    numbers = [str(number) for number in range(23)]
    variants = [replace_random_words(base_text, seed, seed % 5) for seed in range(60)]
    derived_variants = [
        replace_random_words(text, 100 + seed, 1) for seed, text in enumerate(variants)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    same_footer = [
        f"{generate_text(seed, seed % 12)} {generate_text(3, 40)}"
        for seed in range(10, 50)
    ]
    at_threshold = [" ".join(numbers), " ".join(numbers[:20]), " ".join(numbers[4:])]
    same_suffix = [
        " ".join(f"{prefix if pos < 9 else 'core'}{pos}" for pos in range(80))
        for prefix in "xy"
    ]
    texts = (
        dict(
            enumerate(
                [
                    *variants,
                    *derived_variants,
                    *chain,
                    *same_footer,
                    *at_threshold,
                    *same_suffix,
                ]
            )
        )
        | edge_case_texts()
    )
    groups_df = jaccard.near_duplicate_groups(table(spark, texts), width, percent)
    assert collect_by_id(groups_df.drop("class_id")) == expected_groups(
        texts, width, percent
    )


def test_long_document_is_not_replicated_to_buckets_of_its_excerpts(spark):
    excerpts = [generate_text(seed, 60) for seed in range(100)]
    docs = table(
        spark,
        dict(enumerate([*excerpts, " ".join(excerpts), " ".join(excerpts[1:])])),
        untidy=False,
    )
    bucket_members_df = jaccard._build_buckets(
        ordered_sets.build_ordered_sets(docs, 5, 80).filter("length(tokens) > 0"), 80
    )
    assert bucket_members_df.filter("doc_id >= 100").count() == 2


def expected_trimming(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        data[pos : pos + length]
        for data in encoded.values()
        for pos in range(len(data) - length + 1)
    )
    expected = {}
    for doc_id, data in encoded.items():
        removed_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if counts[data[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = b"\1" * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        expected[doc_id] = {
            "n_bytes": len(data),
            "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept": bytes(
                byte
                for byte, is_removed in zip(data, removed_mask, strict=True)
                if not is_removed
            ),
        }
    return expected


@pytest.mark.parametrize(("length", "anchor_bytes"), [(400, 1 << 20), (60, 50)])
def test_remove_repeated_substrings_matches_brute_force(
    spark, monkeypatch, length, anchor_bytes
):
    monkeypatch.setattr(repeats, "MAX_ANCHOR_BYTES", anchor_bytes)
    passage = generate_text(1, 200)
    digits = "".join(map(str, range(1000, 1400)))
    exact_length = digits[:length]
    too_short = digits[500 : 499 + length]
    split_text = digits[1000 : 1000 + length]
    samples = [
        f"{generate_text(seed, 30)} {passage[seed : 300 + 9 * seed]} {generate_text(-seed, 9)}"
        for seed in range(10, 60)
    ]
    samples += [
        passage,
        replace_random_words(passage, 1, 2),
        generate_text(2, 150) * 2,
        "ab" * (length // 2 + 1),
        "cd" * (length // 2),
    ]
    samples += [
        f"<{exact_length}>",
        exact_length,
        f"<{too_short}>",
        f"({too_short})",
        split_text,
        split_text[:20],
        split_text[20:],
    ]
    texts = dict(enumerate(samples)) | edge_case_texts()
    assert collect_by_id(
        repeats.remove_repeated_substrings(table(spark, texts), length)
    ) == expected_trimming(texts, length)


def expected_passages(texts, length):
    words_by_id = {doc_id: split_words(text) for doc_id, text in texts.items()}
    counts = Counter(
        tuple(words[pos : pos + length])
        for words in words_by_id.values()
        for pos in range(len(words) - length + 1)
    )
    for doc_id, words in words_by_id.items():
        repeated_mask = bytearray(len(words))
        for pos in range(len(words) - length + 1):
            if counts[tuple(words[pos : pos + length])] > 1:
                repeated_mask[pos : pos + length] = b"x" * length
        data = (texts[doc_id] or "").encode()
        offsets = [*[word.start() for word in re.finditer(rb"\S+", data)], len(data)]
        yield from (
            (doc_id, offsets[run.start()], offsets[run.end()])
            for run in re.finditer(b"x+", repeated_mask)
        )


@pytest.mark.parametrize(("length", "anchor_bytes"), [(51, 1 << 20), (12, 50)])
def test_find_repeated_passages_matches_brute_force(
    spark, monkeypatch, length, anchor_bytes
):
    monkeypatch.setattr(repeats, "MAX_ANCHOR_BYTES", anchor_bytes)
    passage = generate_text(1, 200)
    left, right, split_text, too_short = (
        " ".join(f"{letter}{n}" for n in range(length)) for letter in "wxyz"
    )
    samples = [
        f"{generate_text(seed, 30)} {passage[seed : 300 + 9 * seed]} {generate_text(-seed, 9)}"
        for seed in range(10, 60)
    ]
    samples += [
        passage,
        replace_random_words(passage, 1, 2),
        f"{generate_text(2, 150)} " * 2,
        "ab " * (length + 1),
        "cd " * length,
    ]
    samples += [
        left,
        f" {right.upper().replace(' ', ' \t')}\n",
        f"{left}  {right} end",
        f"<{too_short}",
        f"({too_short}",
    ]
    samples += [split_text, split_text[:15], split_text[15:]]
    texts = dict(enumerate(samples)) | edge_case_texts()
    passages_df = repeats.find_repeated_passages(table(spark, texts), length)
    assert sorted(map(tuple, passages_df.collect())) == sorted(
        expected_passages(texts, length)
    )


def test_long_texts_with_few_words_have_no_repeated_passages(spark):
    assert not collect_rows(
        repeats.find_repeated_passages(
            table(spark, {1: "x" * 500, 2: "x" * 500, 3: " " * 500, 4: None})
        )
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 4_000])
def test_contamination_is_found_regardless_of_shingle_position(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    passages = [
        generate_text(100 + size, size) for size in (5, 6, 9, 14, 20, 37, 54, 80, 300)
    ]
    items = [
        *enumerate(passages),
        (0, passages[0]),
        (None, passages[3]),
        (20, None),
        (21, ""),
        (22, "ONE"),
    ]
    samples = [
        f"{generate_text(seed, 3000)}\n{passage.title()}\t{generate_text(-seed, 9)}"
        for seed, passage in enumerate(passages)
    ]
    samples += [
        *passages,
        *[
            replace_random_words(passage, num_edits, num_edits)
            for passage in passages
            for num_edits in (1, 2, 3)
        ],
    ]
    samples += [
        f"{passage[:150]} {generate_text(5, 900)} {passage[150:]}"
        for passage in passages
    ]
    texts = dict(enumerate(samples)) | edge_case_texts()

    item_shingles = {item_id: get_shingles(text, 5) for item_id, text in items if text}
    doc_shingles = {doc_id: get_shingles(text, 5) for doc_id, text in texts.items()}
    pairs = [
        (doc, item, len(shingles), len(shingles & doc_shingles[doc]))
        for item, shingles in item_shingles.items()
        for doc in texts
    ]
    matches_df = decontamination.find_contamination(
        table(spark, texts), create_literal_df(spark, items, ITEMS_SCHEMA)
    )
    assert Counter(map(tuple, matches_df.drop("containment").collect())) == Counter(
        (doc, item, size, overlap)
        for doc, item, size, overlap in pairs
        if 100 * overlap >= 80 * size
    )


def test_empty_benchmark_matches_nothing(spark):
    assert not collect_rows(
        decontamination.find_contamination(
            table(spark, {1: "text"}), create_literal_df(spark, [], ITEMS_SCHEMA)
        )
    )


def test_empty_texts_have_no_near_duplicates_repeats_or_contamination(spark):
    docs = table(spark, {1: None, 2: ""})
    assert sorted(map(tuple, jaccard.near_duplicate_groups(docs).collect())) == [
        (1, 0, 1, 1),
        (2, 0, 2, 2),
    ]
    assert collect_by_id(repeats.remove_repeated_substrings(docs)) == expected_trimming(
        {1: None, 2: ""}, 400
    )
    assert not collect_rows(
        decontamination.find_contamination(
            docs, create_literal_df(spark, [(1, "some item")], ITEMS_SCHEMA)
        )
    )
