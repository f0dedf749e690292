"""Encode whole texts as token ids using a `tokenizers` vocabulary file."""

import json

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from recurra.llm.arrays import (
    SPACE,
    build_binary_array,
    iter_bounded_slices,
    flatten_binary_array,
    build_list_array,
    lengths_to_offsets,
)

_BYTES_PER_CALL = 1 << 12


def get_token_byte_lengths(tokenizer_json: str) -> np.ndarray | None:
    """Return the byte length of each token, indexed by id, or None if the tokenizer is not plain byte-level BPE."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_byte_level = (
        config["normalizer"] is None
        and (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
    )
    if not is_plain_byte_level:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


class TextEncoder:
    """Batch encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A plain byte-level tokenizer always starts a new token at a space followed by a non-whitespace character. When
    `token_byte_lengths` is provided (see `get_token_byte_lengths`), texts are therefore split into words at those
    positions, and each distinct word in a batch is encoded only once.
    """

    def __init__(self, tokenizer_json: str, token_byte_lengths: np.ndarray | None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._widths = token_byte_lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts and the token count of each text."""
        if self._widths is None:
            ids_per_text = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )

        data, offsets = flatten_binary_array(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_array(data, np.diff(boundaries)).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids. Self-delimiting words are encoded together, then split by byte length."""
        data, offsets = flatten_binary_array(words)
        is_self_delimiting = _word_boundary_mask(data)[offsets[:-1]] & (
            np.diff(offsets) > 1
        )
        run_bounds = [0, *np.flatnonzero(~is_self_delimiting), len(words)]
        id_chunks = [np.empty(0, np.int32)]
        for run_start, run_end in zip(run_bounds, run_bounds[1:]):
            for chunk_start, chunk_end in iter_bounded_slices(
                offsets[run_start : run_end + 1], _BYTES_PER_CALL
            ):
                id_chunks.append(
                    self._ids(
                        data[
                            offsets[run_start + chunk_start] : offsets[
                                run_start + chunk_end
                            ]
                        ].tobytes()
                    )
                )
        ids = np.concatenate(id_chunks)
        return build_list_array(
            ids,
            np.diff(np.searchsorted(lengths_to_offsets(self._widths[ids]), offsets)),
        )

    def _ids(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces followed by a character that can't be whitespace.

    In UTF-8, every whitespace character starts with a byte no greater than 0x20 (space), or with C2, E1, E2 or E3.
    """
    is_non_whitespace = np.arange(256) > SPACE
    is_non_whitespace[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == SPACE) & is_non_whitespace[data[1:]]
    return is_word_start
