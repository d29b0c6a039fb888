"""Encode texts as token ids, stored as little-endian unsigned 32-bit integers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
_ID_LISTS = pa.list_(pa.uint32())

_BYTES_PER_CHUNK = 5 * 2**19
# Encoding costs 25% less per word in batches of a hundred words than in batches of thousands.
_BYTES_PER_CALL = 2**10
# Cached words take about 35 bytes each.
_MAX_KNOWN_WORDS = 2_000_000
_WHITESPACE_PROBE = " One two,  three\n4\t'five . é\r\n"


class TextEncoder:
    """Encode texts using a ``tokenizers`` JSON definition, without adding special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": _ID_LISTS}).empty_table()
        text_ids, *ids_per_word = self._encode(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self._drops_spacing = text_ids == [
            token for word_ids in ids_per_word for token in word_ids
        ]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. A null text yields an empty array."""
        for chunk in _iter_chunks(
            texts.cast(pa.string()).fill_null(""), _BYTES_PER_CHUNK
        ):
            for ids in (
                self._by_words(chunk) if self._drops_spacing else self._whole(chunk)
            ):
                yield ids.values.to_numpy()

    def _by_words(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding and caching any cache misses."""
        if len(self._known) > _MAX_KNOWN_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = self._known.slice(0, _MAX_KNOWN_WORDS // 2)
        indices = pc.index_in(self._known["word"], value_set=words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached_words = words.take(miss_indices)
        new_entries = pa.table(
            {"word": uncached_words, "ids": self._whole(uncached_words)}
        )
        ids = [
            *self._known["ids"].filter(indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        batches = (
            self._encode(chunk.to_pylist())
            for chunk in _iter_chunks(texts, _BYTES_PER_CALL)
        )
        return pa.concat_arrays([pa.array(ids, _ID_LISTS) for ids in batches])

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _iter_chunks(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Split the array into one or more chunks of about ``size`` bytes, keeping each text intact."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))
