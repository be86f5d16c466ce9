"""Batch encoding of texts into token ids, matching the output of a `tokenizers` tokenizer."""

from __future__ import annotations

import json
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from shelfproof.llm.batches import RaggedArray, sizes_to_bounds

# The regex that byte-level tokenizers use to split a text before applying BPE merges.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Tokenizer files map these bytes to the same code point, and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# In UTF-8, every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_MAX_FAST_PATH_LENGTH = 256


class TokenizerFile(NamedTuple):
    """A tokenizer's JSON definition, in a form that can be shipped to executors.

    Attributes:
        ranks: maps token bytes to token id for a plain byte-level BPE; otherwise empty.
    """

    definition: str
    ranks: Mapping[bytes, int]

    @classmethod
    def read(cls, path: str) -> TokenizerFile:
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, _extract_merge_ranks(definition))


class Encoder:
    """Encodes texts without truncation, with an equivalent fast path for plain byte-level BPE.

    Such a tokenizer always starts a token at the space before a word, so texts are split there and
    each distinct chunk in a batch is encoded once. Short chunks go through `tiktoken`, which is
    several times faster, provided all their code points are below U+0800, where character classes
    are consistent across Unicode versions.
    """

    def __init__(self, file: TokenizerFile):
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._merger = None
        if file.ranks:
            self._merger = tiktoken.Encoding(
                "ranks",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=file.ranks,
                special_tokens={},
            )
            self._token_bytes = np.zeros(max(file.ranks.values()) + 1, np.int64)
            self._token_bytes[list(file.ranks.values())] = list(map(len, file.ranks))
            added_tokens = self._tokenizer.get_added_tokens_decoder().values()
            added_lead_bytes = [token.content.encode()[0] for token in added_tokens]
            self._opens_word = ~np.isin(
                np.arange(256), _WHITESPACE_LEAD_BYTES + added_lead_bytes
            )
            self._unusual = np.isin(
                np.arange(256), [*range(0xE0, 0x100), *added_lead_bytes]
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids without adding special tokens. Texts must be valid UTF-8."""
        if not self._merger:
            return self._encode_each(texts)
        data, bounds = RaggedArray.of_bytes(texts)
        can_start_word = np.append(self._opens_word.take(data), False)
        can_start_word[bounds] = False
        is_space_before_word = (data == ord(" ")) & can_start_word[1:]
        is_boundary = np.append(is_space_before_word, False)
        is_boundary[bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = RaggedArray(data, chunk_bounds).to_binary().dictionary_encode()

        distinct_chunks = RaggedArray.of_bytes(chunks.dictionary)
        fast_mask = np.zeros(len(chunks.dictionary), bool)
        fast_mask[chunks.indices.to_numpy()] = is_space_before_word[chunk_bounds[:-1]]
        fast_mask &= distinct_chunks.sizes <= _MAX_FAST_PATH_LENGTH
        unsupported_offsets = np.flatnonzero(self._unusual.take(distinct_chunks.values))
        fast_mask[
            np.searchsorted(distinct_chunks.bounds, unsupported_offsets, "right") - 1
        ] = False
        encoded = pa.concat_arrays(
            [
                self._encode_joined(chunks.dictionary.filter(fast_mask)).to_binary(),
                self._encode_each(chunks.dictionary.filter(~fast_mask)).to_binary(),
            ]
        )
        positions = (
            np.where(
                fast_mask, np.cumsum(fast_mask), fast_mask.sum() + np.cumsum(~fast_mask)
            )
            - 1
        )
        ids = RaggedArray.of_bytes(encoded.take(positions[chunks.indices.to_numpy()]))
        return RaggedArray(
            ids.values.view(np.uint32),
            ids.bounds[np.searchsorted(chunk_bounds, bounds)] // 4,
        )

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        strings = texts.cast(pa.large_string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return RaggedArray.of_rows([encoding.ids for encoding in encodings], np.uint32)

    def _encode_joined(self, chunks: pa.Array) -> RaggedArray:
        """Encode chunks in one call; each starts with a space and a word, so they are independent."""
        data, bounds = RaggedArray.of_bytes(chunks)
        ids = self._merger.encode_to_numpy(data.tobytes().decode())
        return RaggedArray(
            ids, np.searchsorted(sizes_to_bounds(self._token_bytes[ids]), bounds)
        )


def _extract_merge_ranks(definition: str) -> dict[bytes, int]:
    """Return token ids as merge ranks, or an empty dict if the fast path does not apply.

    Ids are valid ranks only if they increase in merge order and every token encodes to itself.
    """
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = Tokenizer.from_str(definition).model
    is_plain_bpe = (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in config["model"]
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return {}
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    char_to_byte = {chr(b): b for b in _VISIBLE_BYTES} | {
        chr(256 + i): b for i, b in enumerate(remapped_bytes)
    }
    merged_tokens = [
        "".join(pair).replace(" ", "") for pair in config["model"]["merges"]
    ]
    ids_by_token = {
        token: [piece.id for piece in model.tokenize(token)]
        for token in [*char_to_byte, *merged_tokens]
    }
    if any(len(ids) != 1 for ids in ids_by_token.values()) or merged_tokens != sorted(
        set(merged_tokens), key=ids_by_token.get
    ):
        return {}
    return {
        bytes(map(char_to_byte.get, token)): ids[0]
        for token, ids in ids_by_token.items()
    }
