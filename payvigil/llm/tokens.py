"""Batch tokenization that matches the `tokenizers` library exactly while avoiding redundant work."""

from __future__ import annotations

import json
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from payvigil.llm.arrays import (
    SPACE,
    sizes_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    release_memory,
)

# Split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LAST_WHITE_SPACE = 0x3000
_MAX_PLAIN_WORD_BYTES = 1024
_WORDS_PER_CALL = 50_000


class BatchEncoder:
    """Encodes batches of text with the tokenizer in `definition`, the JSON contents of a tokenizer file.

    A plain byte-level BPE never merges a word with the following space, so each distinct word in a batch is encoded
    only once, using the faster `tiktoken` with the same merges. Other tokenizers encode each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._special = [token["content"] for token in config["added_tokens"]]
        self._merger = _to_tiktoken_encoding(config)
        whitespace = filter(str.isspace, map(chr, range(_LAST_WHITE_SPACE + 1)))
        self._may_end_blank = np.isin(
            np.arange(256), [char.encode()[-1] for char in whitespace]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts into concatenated token ids and per-text offsets, without adding special tokens."""
        if self._merger is None:
            encoded = [
                np.array(self._encode_whole(text.as_py()), np.uint32) for text in texts
            ]
            return np.concatenate(encoded), sizes_to_offsets(
                [len(ids) for ids in encoded]
            )

        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == SPACE) & ~self._may_end_blank[data[:-1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        del is_boundary
        release_memory()
        unique_words = words.dictionary.cast(pa.large_string())
        starts = range(0, max(len(unique_words), 1), _WORDS_PER_CALL)
        word_tokens = pa.concat_arrays(
            [self._encode_words(unique_words[i : i + _WORDS_PER_CALL]) for i in starts]
        )
        encoded = word_tokens.take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        fallback_mask = pc.greater(pc.binary_length(words), _MAX_PLAIN_WORD_BYTES)
        for special_token in self._special:
            fallback_mask = pc.or_(
                fallback_mask, pc.match_substring(words, special_token)
            )
        encode_fast = self._merger.encode_ordinary
        pairs = zip(
            words.to_numpy(zero_copy_only=False),
            fallback_mask.to_numpy(zero_copy_only=False).tolist(),
        )
        encoded = [
            self._encode_whole(word) if needs_fallback else encode_fast(word)
            for word, needs_fallback in pairs
        ]
        offsets = sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded))
        )
        return pa.LargeListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(encoded), np.uint32, offsets[-1])
        )


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE with ids in merge order to `tiktoken`. Return None for any other tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    # The vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points starting at 256.
    invisible = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    byte_to_code = {byte: byte for byte in range(256)} | {
        byte: 256 + index for index, byte in enumerate(invisible)
    }
    alphabet = [chr(code) for code in byte_to_code.values()]
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    if ids != sorted(set(ids)) or not all(
        token in model["vocab"] for token in alphabet
    ):
        return None
    code_to_byte = {code: byte for byte, code in byte_to_code.items()}
    ranks = {
        token.translate(code_to_byte).encode("latin-1"): model["vocab"][token]
        for token in alphabet + merged
    }
    return tiktoken.Encoding(
        "corpus", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
