"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

import json
import os
import string
from functools import cached_property
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from keyferry.llm import arrays

SLICE_BYTES = 1 << 22
_MEMO_BYTES = 1 << 25
_WORDS_PER_CALL = 2_000
_BLANKS, _PUNCTUATION = b" \n", b".,;:!?"
# The second-to-last byte in the UTF-8 encoding of each non-ASCII whitespace character.
_UNICODE_WHITESPACE_BYTES = b"\x80\x81\x9a\xc2"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    The tokenizer file is read at construction, so executors do not need a copy. Byte-level BPE never merges across
    words, so for those models each worker encodes a word once and stores the result in a bounded cache.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self.version = (
            f"{Path(path).stem}@{sha256(self._definition.encode()).hexdigest()[:12]}"
        )
        self._by_word = _encodes_words_independently(json.loads(self._definition))
        self._forget()

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.cast(pa.string()).to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
            )
        data, offsets = arrays.flatten_bytes(texts)
        bounds = _find_word_boundaries(data, offsets)
        words = arrays.to_binary_array(data, bounds).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return arrays.to_list_array(
            ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)], ids.values
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _word_ids(self, words: pa.BinaryArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = [
            self._encode_words(new_words[i : i + _WORDS_PER_CALL])
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        pretokenized = [words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()]
        [encoding] = self._tokenizer.encode_batch_fast(
            pretokenized, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        _, word_offsets = arrays.flatten_bytes(words)
        return arrays.to_list_array(
            np.searchsorted(
                arrays.lengths_to_offsets(self._token_bytes[ids]), word_offsets
            ),
            ids,
        )


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens_are_simple = all(
        token["content"].isascii()
        and set(token["content"].encode()).isdisjoint(_BLANKS + _PUNCTUATION)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition["added_tokens"]
    )
    return (
        added_tokens_are_simple
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits.

    It splits before a space or newline that starts a whitespace sequence, and before punctuation after a letter.
    """
    raw = data.tobytes()

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            raw.translate(bytes(value in byte_values for value in range(256))), bool
        )

    ends_non_whitespace = data > ord(" ")
    ends_non_whitespace[1:] &= (data[1:] < 0x80) | ~byte_mask(
        _UNICODE_WHITESPACE_BYTES
    )[:-1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_mask(_BLANKS)[1:] & ends_non_whitespace[:-1]
    is_boundary[1:-1] |= (
        byte_mask(_PUNCTUATION)[1:] & byte_mask(string.ascii_letters.encode())[:-1]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
