import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from skymart.llm.arrays import iter_groups, owners, split_batches, rebatch_by_key
from skymart.llm.words import find_words
from tests.llm.corpus import reference_tokenize

TEXTS = st.lists(
    st.none() | st.text("ab1 .\n\x00éÉİß— 　漢🙂", max_size=40), max_size=6
)


@given(TEXTS)
def test_words_and_offsets_match_regex_tokenizer(texts):
    words = find_words(pa.array(texts, pa.string()))
    row_indices = owners(words.counts)
    starts = words.code_points(row_indices, words.starts)
    ends = words.code_points(row_indices, words.ends)
    actual = [
        reference_tokenize(texts[i][start:end])
        for i, start, end in zip(row_indices, starts, ends)
    ]
    assert actual == [[word] for text in texts for word in reference_tokenize(text)]
    assert words.counts.tolist() == [len(reference_tokenize(text)) for text in texts]


@given(st.lists(st.text("abé", min_size=1, max_size=30), min_size=1, max_size=30))
def test_hashes_match_iff_words_match_ignoring_case(tokens):
    hashes = find_words(pa.array([" ".join(tokens), "!".join(tokens).upper()])).hashes
    assert hashes[: len(tokens)].tolist() == hashes[len(tokens) :].tolist()
    assert len(set(hashes)) == len(set(tokens))


def test_shingle_hash_depends_on_word_order_but_not_position():
    row_indices, hashes = find_words(
        pa.array(["a b c", "", "z a b c", "c b a", "a b"])
    ).shingles(3)
    assert row_indices.tolist() == [0, 2, 2, 3, 4]
    assert hashes[0] == hashes[2] and len(set(hashes)) == 4


@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7), st.integers(1, 9))
def test_rebatching_preserves_rows_and_never_splits_a_key(keys, batch_size, min_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    key_batches = [
        table["key"].to_pylist()
        for table in rebatch_by_key(iter(batches), ["key"], min_rows)
    ]
    assert sum(key_batches, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in key_batches) == len(set(keys))
    group_sizes = [len(table) for table in iter_groups(iter(batches), ["key"])]
    assert group_sizes == np.unique(keys, return_counts=True)[1].tolist()


def test_split_batches_keeps_oversized_text_intact():
    batch = pa.record_batch({"text": ["a" * 5000, None, "b" * 5000, ""]})
    chunks = [
        chunk["text"].to_pylist() for chunk in split_batches(iter([batch]), budget=1000)
    ]
    assert sum(chunks, []) == batch["text"].to_pylist() and len(chunks) == 3
