"""The array code that runs inside tasks, against plain Python."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import get_shingles, split_words
from tillwise.llm import packets, words
from tillwise.llm.arrays import get_string_buffers
from tillwise.llm.burrows_wheeler import find_repeat_starts
from tillwise.llm.elias_fano import EliasFanoSequence, encode_ascending
from tillwise.llm.ngram_trie import distinct_windows
from tillwise.llm.perfect_hash import PerfectHash
from tillwise.llm.prefix_tree import find_similar_sets
from tillwise.llm.sharding import hilbert_index

property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "abcdefgh",
    "z" * 31,
]
texts_strategy = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=8,
)


@property_test_settings
@given(texts_strategy)
def test_words_share_a_fingerprint_only_if_equal(batch):
    hashes, bounds = words.words(pa.array(["skipped", *batch])[1:])
    expected = [word for text in batch for word in split_words(text)]
    assert np.diff(bounds).tolist() == [len(split_words(text)) for text in batch]
    assert (
        len(set(zip(expected, hashes.tolist(), strict=True)))
        == len(set(expected))
        == len(set(hashes.tolist()))
    )


@property_test_settings
@given(texts_strategy, st.integers(1, 5))
def test_shingle_sets_overlap_like_sets_of_words(batch, width):
    hashes, bounds = words.shingle_sets(pa.array(batch), width)
    found = np.split(hashes, bounds[1:-1])
    for (one, first), (other, second) in product(
        zip(batch, found, strict=True), repeat=2
    ):
        assert np.isin(first, second).sum() == len(
            get_shingles(one, width) & get_shingles(other, width)
        )


@property_test_settings
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)), max_size=4)
)
def test_packets_give_back_their_columns(columns):
    packet = packets.pack(*[np.array(column, np.int64) for column in columns])
    assert [column.tolist() for column in packets.unpack(packet)] == columns


@property_test_settings
@given(st.lists(st.integers(0, 3) | st.integers(0, 2**40), min_size=1, max_size=400))
def test_an_elias_fano_sequence_is_read_and_searched_like_a_list(gaps):
    values = np.cumsum(gaps)
    sequence = EliasFanoSequence(encode_ascending(values))
    assert sequence.at(np.arange(len(values))).tolist() == values.tolist()
    targets = np.concatenate([values, values + 1, values // 2, [2**60]])
    for first, end in [(0, len(values)), (len(values) // 3, len(values) // 2)]:
        places, equal = sequence.successor(
            targets, np.full_like(targets, first), np.full_like(targets, end)
        )
        assert places.tolist() == [
            bisect_left(values, target, first, end) for target in targets
        ]
        assert equal.tolist() == np.isin(targets, values[first:end]).tolist()


def test_windows_of_large_ids_sort_without_overflow():
    windows = np.random.default_rng(0).choice([1, 2, 2**35, 2**36], (4, 500))
    rows, numbers = distinct_windows(list(windows))
    assert windows.T[rows].tolist() == np.unique(windows.T, axis=0).tolist()
    assert (windows.T[rows][numbers] == windows.T).all()


@property_test_settings
@given(
    st.lists(st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=6),
    st.integers(1, 9),
)
def test_backward_extension_finds_exactly_the_repeated_windows(strings, length):
    data, bounds = get_string_buffers(pa.array(strings))
    windows = {
        base + start: string[start : start + length]
        for base, string in zip(bounds[:-1].tolist(), strings, strict=True)
        for start in range(len(string) - length + 1)
    }
    counts = Counter(windows.values())
    assert find_repeat_starts(data, bounds, length).tolist() == [
        at for at, window in windows.items() if counts[window] > 1
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 65, 50_000])
def test_a_perfect_hash_is_minimal_and_small(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 4), np.uint64)
    keys[:, :3] = 7
    function = PerfectHash.of(keys)
    assert sorted(function.slots(keys)) == list(range(size))
    assert 64 * len(function.bits) <= 4 * size + 256
    assert function.slots(keys + 1).max(initial=-1) < size


@property_test_settings
@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12),
    st.sampled_from([1, 25]),
    st.sampled_from([1, 50, 75, 100]),
)
def test_the_prefix_tree_finds_each_similar_pair_once(seeds, spread, percent):
    sets = [
        {spread * seed + step for seed in own for step in range(spread)}
        for own in seeds
    ]
    matches = find_similar_sets(
        [np.array(sorted(own)) for own in sets],
        np.array([len(own) for own in sets]),
        percent,
    )
    found = sorted(
        tuple(sorted((row, partner)))
        for row, partners in matches
        for partner in partners
    )
    pairs = combinations(range(len(sets)), 2)
    assert found == [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 5), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_the_hilbert_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()
