"""Tokenization and word-shape features for each token and its context window.

A token is a run of letters, a run of digits or any other single visible character. Its shape
encodes a word's case and whether it is a single letter, a number's length, or the character itself,
plus the preceding separator. Cue words that signal personal data (PII) get dedicated shapes.
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from shelfproof.llm.batches import RaggedArray

# Cue words that precede or form part of PII, by category. At most eight letters each.
CUES = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "mme",
        "mlle",
        "herr",
        "frau",
        "sra",
    ),
    "greeting": ("dear", "regards", "signed", "attn"),
    "person": ("name", "surname", "patient", "customer", "author"),
    "street": ("street", "avenue", "ave", "road", "rd", "lane", "drive", "blvd"),
    "telephone": ("tel", "phone", "mobile", "fax", "call"),
    "identity": ("ssn", "passport", "security"),
    "birth": ("born", "birth", "dob", "birthday"),
    "at": ("at",),
    "dot": ("dot",),
    "is": ("is",),
}
NEIGHBOUR_OFFSETS = range(-3, 4)

_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[[*range(0x21), 0x7F]] = _SPACE
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK

# Whether a token is capitalized, indexed by its first two bytes, which covers the cased alphabets.
_IS_UPPERCASE = np.zeros((256, 256), bool)
for _character in filter(str.isupper, map(chr, range(0x800))):
    _IS_UPPERCASE[tuple(_character.encode())] = True

_MAX_TOKEN_LENGTH = 12
_CASES, _GAPS = 3, 3
_NUMBER_FORM_OFFSET = 128
_WORD_FORM_OFFSET = _NUMBER_FORM_OFFSET + _MAX_TOKEN_LENGTH
_CUE_FORM_OFFSET = _WORD_FORM_OFFSET + 2 * _CASES
_NUM_SHAPES = _GAPS * (_CUE_FORM_OFFSET + _CASES * len(CUES))
NUM_FEATURES = _NUM_SHAPES * len(NEIGHBOUR_OFFSETS) + 1

_CUE_KEYS, _CUE_GROUPS = np.array(
    sorted(
        (int.from_bytes(word.encode(), "little"), group)
        for group, words in enumerate(CUES.values())
        for word in words
    ),
    np.uint64,
).T
_PREFIX_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(9)] + [0] * (_MAX_TOKEN_LENGTH - 8),
    np.uint64,
)
_LOWERCASE_MASK = np.uint64(0x2020202020202020)


class TokenFeatures(NamedTuple):
    """Byte offsets and feature indices per token; `bounds` indexes each text's first token."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> TokenFeatures:
        byte_classes = _BYTE_CLASSES.take(texts.values)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) | (
            byte_classes[1:] == _MARK
        )
        is_boundary[texts.bounds] = True
        run_bounds = np.flatnonzero(is_boundary)
        non_space_runs = np.flatnonzero(byte_classes[run_bounds[:-1]])
        starts = run_bounds[non_space_runs]
        ends = run_bounds[non_space_runs + 1]
        bounds = np.searchsorted(starts, texts.bounds)

        padded_bytes = np.concatenate([texts.values, np.zeros(8, np.uint8)])
        gaps = (byte_classes[starts - 1] == _SPACE).astype(np.int16) + (
            padded_bytes[starts - 1] == ord("\n")
        )
        gaps[bounds[:-1][np.diff(bounds) > 0]] = _GAPS - 1
        forms = _encode_token_forms(padded_bytes, starts, ends - starts)
        shapes = forms * _GAPS + gaps * (forms < _CUE_FORM_OFFSET)
        return cls(
            starts, ends, _build_context_features(RaggedArray(shapes, bounds)), bounds
        )


def _encode_token_forms(
    padded_bytes: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    first_byte = padded_bytes[starts]
    second_byte = padded_bytes[starts + 1]
    sizes = sizes.clip(max=_MAX_TOKEN_LENGTH)
    is_capitalized = _IS_UPPERCASE[first_byte, second_byte]
    case = is_capitalized.astype(np.int16) + (
        is_capitalized & (sizes > 1) & _IS_UPPERCASE[second_byte, 0]
    )
    prefixes = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=(1,))[
        starts
    ]
    keys = (prefixes | _LOWERCASE_MASK) & _PREFIX_MASKS[sizes]
    cue_indices = np.searchsorted(_CUE_KEYS, keys).clip(max=len(_CUE_KEYS) - 1)
    byte_class = _BYTE_CLASSES[first_byte]
    cue_group = _CUE_GROUPS[cue_indices].astype(np.int16)
    return np.select(
        [byte_class == _MARK, byte_class == _DIGIT, _CUE_KEYS[cue_indices] == keys],
        [
            first_byte,
            _NUMBER_FORM_OFFSET + sizes - 1,
            _CUE_FORM_OFFSET + _CASES * cue_group + case,
        ],
        _WORD_FORM_OFFSET + _CASES * (sizes > 1) + case,
    ).astype(np.int16)


def _build_context_features(shapes: RaggedArray) -> np.ndarray:
    """Return one column per context offset, padding texts with shape 0, plus a bias column."""
    radius = max(NEIGHBOUR_OFFSETS)
    positions = np.arange(len(shapes.values)) + radius * (shapes.owners() + 1)
    padded_shapes = np.zeros(len(positions) + radius * len(shapes.bounds), np.int16)
    padded_shapes[positions] = shapes.values
    columns = [
        padded_shapes[positions + offset] + _NUM_SHAPES * i
        for i, offset in enumerate(NEIGHBOUR_OFFSETS)
    ]
    return np.stack([*columns, np.full(len(positions), NUM_FEATURES - 1, np.int16)]).T
