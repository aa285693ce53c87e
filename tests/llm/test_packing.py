import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skymart.llm.packing import best_two_fit, pack, build_sequences, token_pieces
from skymart.llm.tokens import Encoder, default_tokenizer_file, shared_encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_words
from tests.rows import make_df, collect_sorted_tuples

CAPACITY = 64
FRAGMENTS = [
    *"aZ9 \n\t\r.'é漢🙂  \x00\x1ć",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module")
def forgetful_encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer, remembered_words=20)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [" ".join(generate_words(rng, rng.randint(1, 40))) for _ in range(150)]
    boundary_texts = [
        " a" * (length - 1) for length in (CAPACITY, CAPACITY + 1, 2 * CAPACITY)
    ]
    return [
        *enumerate([*texts, *boundary_texts, " ".join(generate_words(rng, 5000))]),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def packed(spark, rows):
    return pack(token_pieces(documents(spark, rows), capacity=CAPACITY), CAPACITY)


def reference_bin_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin: list[int] = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        while len(current_bin) > 1:
            smallest = min(current_bin)
            available = capacity - sum(current_bin) + smallest
            pairs = [
                pair
                for pair in combinations(remaining, 2)
                if smallest < sum(pair) <= available
            ]
            if not pairs:
                break
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
            current_bin.remove(smallest)
            remaining = sorted([*remaining, smallest], reverse=True)
        bins.append(sorted(current_bin))
    return bins


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_cached_encoder_matches_tokenizer_ids(tokenizer, forgetful_encoder, texts):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(ValueError, match="byte-level"):
        shared_encoder(
            spark, str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json"))
        )


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=7))
def test_histogram_packing_matches_per_piece_reference(histogram):
    plan = best_two_fit(histogram, 30)
    bins = [sorted(lengths.elements()) for lengths, count in plan for _ in range(count)]
    assert bins == reference_bin_packing(list(Counter(histogram).elements()), 30)


def test_best_two_fit_uses_fewer_bins_than_greedy_packing():
    # Greedy packing without swaps gives 4+4 and 3+3+3, with a 3 left over.
    billion = 10**9
    plan = list(best_two_fit({4: 2 * billion, 3: 4 * billion}, 10))
    assert sum(count for _, count in plan) == 2 * billion and len(plan) <= 2


def test_pieces_preserve_token_ids_and_only_first_is_partial(tokenizer, rows, packed):
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *range((len(ids) - 1) % CAPACITY + 1, len(ids) + 1, CAPACITY)]
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            expected[
                doc_id, piece_index, start, end - start, ids[start:end].tobytes()
            ] += 1
    assert (
        Counter(
            collect_sorted_tuples(packed, "doc_id", "piece", "start", "length", "ids")
        )
        == expected
    )


def test_sequences_are_contiguous_and_match_single_node_reference(packed):
    sequences = defaultdict(list)
    for sequence_id, *piece in collect_sorted_tuples(
        packed, "sequence_id", "offset", "length", "ids"
    ):
        sequences[sequence_id].append(piece)
    lengths = [[length for _, length, _ in pieces] for pieces in sequences.values()]
    assert list(sequences) == list(range(len(sequences)))
    assert list(map(sorted, lengths)) == reference_bin_packing(
        sum(lengths, []), CAPACITY
    )
    for pieces, piece_lengths in zip(sequences.values(), lengths):
        assert [offset for offset, _, _ in pieces] == [
            0,
            *accumulate(piece_lengths[:-1]),
        ]
    expected = [
        (sequence_id, b"".join(ids for *_, ids in pieces))
        for sequence_id, pieces in sequences.items()
    ]
    assert (
        collect_sorted_tuples(build_sequences(packed), "sequence_id", "ids") == expected
    )


def test_packing_is_independent_of_partitioning(spark, rows, packed):
    repacked_df = pack(
        token_pieces(documents(spark, rows[::-1], 5), capacity=CAPACITY), CAPACITY
    )
    assert collect_sorted_tuples(repacked_df.drop("ids")) == collect_sorted_tuples(
        packed.drop("ids")
    )


def test_preserves_extra_columns_that_collide_with_internal_names(spark):
    schema = (
        "doc_id long, piece int, length long, rank string, lot string, offset string"
    )
    packed_df = pack(make_df(spark, schema, [(1, 0, 5, "r", "l", "o")]))
    assert collect_sorted_tuples(packed_df) == [(1, 0, 5, "r", "l", 0, 0)]


def test_empty_input_returns_no_sequences(spark):
    assert collect_sorted_tuples(pack(token_pieces(documents(spark, [])))) == []


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, length)]),
            CAPACITY,
        )
