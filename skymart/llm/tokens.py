"""Text tokenization with a byte-level BPE model from the `tokenizers` library."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from skymart.llm.arrays import binary_array, lengths_to_offsets, ranges, utf8_bytes
from skymart.llm.words import word_mask

_WORDS_PER_CALL = 4096
_OTHER, _ALPHANUMERIC, _PUNCTUATION, _SPACE = range(4)


def _byte_kind(byte: bytes) -> int:
    if byte.isalnum():
        return _ALPHANUMERIC
    if byte.isspace():
        return _SPACE
    return _PUNCTUATION if b"!" <= byte <= b"~" else _OTHER


_BYTE_KINDS = bytes(_byte_kind(bytes([byte])) for byte in range(256))


def default_tokenizer_file() -> str:
    """Return the path to the 50,000-token byte-level vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer and return a function that gets the current worker's encoder.

    Only the driver needs access to `tokenizer_file`.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pre_tokenizer = tokenizer.pre_tokenizer
    splits_words = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if not splits_words or pre_tokenizer.add_prefix_space or tokenizer.normalizer:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer})
    return lambda: broadcast.value.setdefault(
        "encoder", Encoder(broadcast.value["tokenizer"])
    )


class Encoder:
    """Tokenizer wrapper that caches token ids per word without changing the output.

    A byte-level tokenizer never merges across word boundaries, so texts can be split there and
    each word encoded and cached independently.
    """

    def __init__(self, tokenizer: Tokenizer, remembered_words: int = 1 << 20):
        self._tokenizer = tokenizer
        self._markers = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.binary())
        self._lengths = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = utf8_bytes(texts)
        boundaries = self._cuts(data, text_offsets)
        cache_indices = self._look_up(binary_array(data, boundaries))
        # Release the memory used by the lookup's large hash table; Arrow would otherwise retain it.
        pa.default_memory_pool().release_unused()
        token_counts = self._lengths[cache_indices]
        token_ids = self._ids[
            ranges(lengths_to_offsets(self._lengths)[cache_indices], token_counts)
        ]
        return (
            token_ids,
            lengths_to_offsets(token_counts)[np.searchsorted(boundaries, text_offsets)],
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return byte offsets that are guaranteed token boundaries regardless of context."""
        content = data.tobytes()
        byte_kinds = np.frombuffer(content.translate(_BYTE_KINDS), np.uint8)
        is_visible = word_mask(data) | (byte_kinds == _PUNCTUATION)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & (byte_kinds[1:] == _SPACE)
        is_boundary[1:-1] |= (byte_kinds[:-1] == _ALPHANUMERIC) & (
            byte_kinds[1:] == _PUNCTUATION
        )
        # Texts containing an added or special token are passed to the tokenizer unsplit.
        for added_token in map(str.encode, self._markers):
            end = 0
            while (match_start := content.find(added_token, end)) >= 0:
                next_text_index = np.searchsorted(text_offsets, match_start, "right")
                end = text_offsets[next_text_index]
                is_boundary[text_offsets[next_text_index - 1] : end] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any misses."""
        if len(self._words) > self._remembered_words:
            # Frequent words tend to be cached first, so evict the newest entries.
            num_retained = self._remembered_words // 2
            self._words, self._lengths = (
                self._words[:num_retained],
                self._lengths[:num_retained],
            )
            self._ids = self._ids[: self._lengths.sum()]
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        token_counts = [self._lengths]
        token_ids = [self._ids]
        # Each task has one core, but the library defaults to one thread per core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for start in range(num_cached, len(dict_array.dictionary), _WORDS_PER_CALL):
            new_words = dict_array.dictionary[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encodings = self._tokenizer.encode_batch_fast(
                [word.decode(errors="replace") for word in new_words],
                add_special_tokens=False,
            )
            id_lists = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
            token_counts.append(id_lists.value_lengths().to_numpy())
            token_ids.append(id_lists.values.to_numpy())
        self._words = dict_array.dictionary
        self._lengths, self._ids = np.concatenate(token_counts), np.concatenate(
            token_ids
        )
        return dict_array.indices.to_numpy()[num_cached:]
