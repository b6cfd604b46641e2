"""Tokenize text using a vocabulary file from the `tokenizers` library.

Most words in a corpus are repeats. Texts are therefore split at boundaries the tokenizer would use
anyway, and each worker calls the library only for segments that are not in its cache.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gridspark.llm.batches import (
    MemoCache,
    build_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    share,
)

# Token IDs are stored and checksummed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

REMEMBERED_BYTES = 24 << 20

# The UTF-8 lead bytes of all Unicode whitespace, and the punctuation that may follow a word.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_PUNCTUATION = b'\n!"#$%&()*+,-./:;=?@[]^{|}~'

# Covers every kind of boundary at which `_piece_bounds` splits.
_PROBE_TEXT = (
    "It's a  b\n c.\n\nDe, 1 23 .5 'll i.'s \t é ΟΔΟΣ \u0301j\xa0 k \xa0l. \n m\n"
    + "".join(f" a{mark}b{mark}{mark}" for mark in _PUNCTUATION.decode())
)


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast an `Encoder` to the executors. Only the driver needs access to the file."""
    return share(spark, Encoder(tokenizer_file))


class Encoder:
    """Produces the IDs of `Tokenizer.encode(text, add_special_tokens=False)`, without truncation.

    Falls back to encoding whole texts if the tokenizer depends on context across split boundaries.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = MemoCache(pa.binary(), REMEMBERED_BYTES)

        # Added tokens are matched verbatim, so avoid splitting in or next to them.
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        reserved_bytes = "".join(token.content for token in added_tokens).encode()
        first_bytes = bytes(token.content.encode()[0] for token in added_tokens)
        self._starts_word = ~_build_byte_mask(_WHITESPACE_LEAD_BYTES + first_bytes)
        self._ends_word = _build_byte_mask(_PUNCTUATION) & ~_build_byte_mask(
            reserved_bytes
        )
        consumes_space = b" " in reserved_bytes or any(
            token.lstrip or token.rstrip for token in added_tokens
        )
        self._may_cut = not consumes_space and self._cuts_like_tokenizer()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's start offset plus the final end offset, and the flattened token IDs.

        `end_id`, if given, is appended to every text.
        """
        text_offsets, data = get_binary_buffers(texts)
        segment_offsets = (
            self._piece_bounds(text_offsets, data) if self._may_cut else text_offsets
        )
        encoded_segments = self._known.apply(
            self._tokenize, build_binary_array(segment_offsets, data)
        )
        id_byte_offsets, id_bytes = get_binary_buffers(
            encoded_segments.dictionary_decode()
        )
        offsets = (
            id_byte_offsets[np.searchsorted(segment_offsets, text_offsets)]
            // ID_TYPE.itemsize
        )
        token_ids = id_bytes.view(ID_TYPE)
        if end_id is None:
            return offsets, token_ids
        return offsets + np.arange(len(offsets)), np.insert(
            token_ids, offsets[1:], end_id
        )

    def _piece_bounds(self, text_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Split before the space that precedes a word, and between a letter and punctuation."""
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_letter = (data | 0x20) - ord("a") < 26
        word_ends = np.flatnonzero(is_letter[:-1] & ~is_letter[1:]) + 1
        is_boundary[word_ends] |= self._ends_word[data[word_ends]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _tokenize(self, segments: pa.Array) -> pa.Array:
        # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        strings = segments.to_numpy(zero_copy_only=False).tolist()
        # Segments are still encoded independently, but one result is cheaper than one per segment.
        encoded = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(strings)
        )
        return build_binary_array(
            sizes_to_offsets(sizes) * ID_TYPE.itemsize, np.array(encoded.ids, ID_TYPE)
        )

    def _cuts_like_tokenizer(self) -> bool:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return False

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [part for part, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        offsets, data = get_binary_buffers(pa.array([_PROBE_TEXT]))
        segments = (
            build_binary_array(self._piece_bounds(offsets, data), data)
            .cast(pa.string())
            .to_pylist()
        )
        return pre_tokenize(_PROBE_TEXT) == list(
            chain.from_iterable(map(pre_tokenize, segments))
        )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
