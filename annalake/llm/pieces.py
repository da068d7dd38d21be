"""Pre-tokenize texts into the pieces that BPE merges are applied within, following a tokenizer's definition."""

from __future__ import annotations

import json
import re
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from annalake.llm.words import EncodedWords, lengths_to_offsets, split_words

# Byte-level vocabularies map printable bytes to themselves, and the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(0x100) if byte not in _PRINTABLE]
UNICODE_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + n): byte for n, byte in enumerate(_UNPRINTABLE)
}

# Pipeline definition for tokenizers that lowercase their input and discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Visible Latin-1 characters are already in NFC, and all Unicode versions categorize and lowercase them the same way.
_LATIN_WORD = re.compile(r"[!-~¡-ÿ]+")
_LATIN_PIECE = re.compile(
    _WORD_PATTERN.replace(r"\p{L}", "a-zªµºß-öø-ÿ").replace(r"\p{N}", "0-9²³¹¼-¾")
)


class Split(NamedTuple):
    """Dictionary-encoded pre-tokenizer output: texts index distinct words, and words index ``pieces``.

    Special token indices start after the last piece.
    """

    text_bounds: np.ndarray
    text_words: np.ndarray
    word_bounds: np.ndarray
    word_pieces: np.ndarray
    pieces: pa.Array


class PreTokenizer:
    """Applies a tokenizer's special tokens, normalizer and pre-tokenizer.

    The latter two depend on version-specific Unicode tables, so they are delegated to the ``tokenizers``
    library. If the tokenizer discards whitespace, only distinct words are split, with a fast path for Latin-1.
    """

    def __init__(self, settings: dict):
        self._steps = Tokenizer.from_str(
            json.dumps(settings | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._by_word = _flatten_pipeline_steps(settings) == _WORD_STEPS
        special_tokens = sorted(
            settings["added_tokens"], key=lambda token: -len(token["content"])
        )
        self.special_ids = [token["id"] for token in special_tokens]
        self._specials = [token["content"] for token in special_tokens]
        self._any_special = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )

    @staticmethod
    def settings(definition: dict) -> dict:
        """Validate a tokenizer definition and extract the settings needed for pre-tokenization."""
        unsupported_options = ("single_word", "lstrip", "rstrip", "normalized")
        if any(
            token[option]
            for token in definition["added_tokens"]
            for option in unsupported_options
        ):
            raise ValueError("added tokens must match literally")
        if [step["type"] for step in _flatten_pipeline_steps(definition)][-1:] != [
            "ByteLevel"
        ]:
            raise ValueError("the pre-tokenizer must end with a ByteLevel step")
        return {
            key: definition[key]
            for key in ("added_tokens", "normalizer", "pre_tokenizer")
        }

    def split(self, texts: pa.Array) -> Split:
        text_offsets = np.arange(len(texts) + 1)
        words = (
            split_words(texts)
            if self._by_word
            else EncodedWords(text_offsets, text_offsets[:-1], texts)
        )
        pieces_per_word = [
            self._word_pieces(word)
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        flat_pieces = list(chain.from_iterable(pieces_per_word))
        special_tokens = {
            position: piece
            for position, piece in enumerate(flat_pieces)
            if isinstance(piece, int)
        }
        for position in special_tokens:
            flat_pieces[position] = None
        encoded = pa.array(flat_pieces, pa.binary()).dictionary_encode()
        piece_indices = (
            encoded.indices.fill_null(len(encoded.dictionary)).to_numpy().copy()
        )
        piece_indices[list(special_tokens)] += np.array(
            list(special_tokens.values()), piece_indices.dtype
        )
        word_bounds = lengths_to_offsets(
            np.fromiter(map(len, pieces_per_word), np.int64)
        )
        return Split(
            words.bounds, words.codes, word_bounds, piece_indices, encoded.dictionary
        )

    def _word_pieces(self, word: str) -> list[str | bytes | int]:
        """Split a word into pieces, representing each special token by its index in ``special_ids``."""
        if not self._any_special.search(word):
            return self._plain_pieces(word)
        pieces = []
        for position, part in enumerate(self._any_special.split(word)):
            pieces += (
                [self._specials.index(part)]
                if position % 2
                else self._plain_pieces(part)
            )
        return pieces

    def _plain_pieces(self, text: str) -> list[str | bytes]:
        if self._by_word and _LATIN_WORD.fullmatch(text):
            return _LATIN_PIECE.findall(text.lower())
        normalized = (
            text
            if self._steps.normalizer is None
            else self._steps.normalizer.normalize_str(text)
        )
        pre_tokens = self._steps.pre_tokenizer.pre_tokenize_str(normalized)
        return [
            bytes(map(UNICODE_TO_BYTE.get, piece)) for piece, _ in pre_tokens if piece
        ]


def _flatten_pipeline_steps(definition: dict) -> list[dict]:
    stages = {
        "normalizers": definition["normalizer"],
        "pretokenizers": definition["pre_tokenizer"],
    }
    return [
        step
        for sequence_key, stage in stages.items()
        if stage
        for step in stage.get(sequence_key, [stage])
    ]
