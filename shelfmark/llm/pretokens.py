"""Tokenization in two separate steps: splitting texts into pre-tokens, and encoding each pre-token.

Encoding is the expensive step and depends only on the pre-token, so it needs to run just once per
distinct pre-token, regardless of how often that pre-token occurs.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfmark.llm.arrays import (
    TokenizedTexts,
    flatten_bytes,
    lengths_to_offsets,
    split_words,
    expand_terms,
)

# Config of lowercasing end-of-word BPE tokenizers, for which a plain word's pre-tokens can be derived directly.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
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

# A plain word is Latin-1 letters followed by ASCII punctuation, excluding apostrophes, which may start a contraction.
LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
PUNCTUATION = '!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
PLAIN_WORD_PATTERN = f"^[{LETTERS}]*[{re.escape(PUNCTUATION)}]*$"

# Byte-level models map bytes that are unprintable in Latin-1 to characters starting at U+0100.
UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_LEVEL_ALPHABET = "".join(
    chr(0x100 + UNPRINTABLE_BYTES.index(byte) if byte in UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# Limits for the per-worker cache reused across batches. It fits over a million pre-tokens of typical length.
MAX_CACHE_BYTES = 40 << 20
MAX_CACHED_LENGTH = 64


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` JSON file, raising ``ValueError`` unless its token ids depend only on the pre-tokens."""
    tokenizer = Tokenizer.from_file(path)
    if tokenizer.pre_tokenizer is None or getattr(tokenizer.model, "dropout", None):
        raise ValueError(f"{path} must have a pre-tokenizer and no dropout.")
    for token in tokenizer.get_added_tokens_decoder().values():
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or (token.normalized and tokenizer.normalizer is not None)
        ):
            raise ValueError(
                f"The added token {token.content} of {path} must be matched literally."
            )
    return tokenizer


class PreTokenizer:
    """Batch tokenizer that produces the same ids as ``tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._by_word = (
            _settings(self._normalizer).get("normalizers") == WORD_NORMALIZERS
            and _settings(self._pre_tokenizer).get("pretokenizers")
            == WORD_PRE_TOKENIZERS
            and not any(
                re.search(rf"\s|{PLAIN_WORD_PATTERN}", content)
                for content in self._added
            )
        )

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Split each text into pre-tokens in the model's alphabet. Each added token is a separate pre-token."""
        if not self._by_word:
            pretoken_lists = pa.array(
                map(self._split_one, texts.to_pylist()), pa.list_(pa.string())
            )
            encoded = pretoken_lists.flatten().dictionary_encode()
            return TokenizedTexts(
                encoded.dictionary,
                encoded.indices.to_numpy(),
                pretoken_lists.offsets.to_numpy(),
            )
        words = split_words(texts)
        word_pretokens = split_words(self._spaced(words.vocabulary.cast(pa.string())))
        return TokenizedTexts(
            word_pretokens.vocabulary,
            *expand_terms(words, word_pretokens.ids, word_pretokens.offsets),
        )

    def n_pieces(self, pretoken: str) -> int:
        return 1 if pretoken in self._added else len(self._tokenize(pretoken))

    def encode(
        self, texts: pa.Array, cache: dict[str, pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets.

        ``cache`` starts empty and is updated in place with arrays of pre-tokens and their ids for reuse across calls.
        """
        pretokens = self.split(texts)
        vocabulary = pretokens.vocabulary.cast(pa.string())
        cached_pretokens = cache.get("pretokens", vocabulary[:0])
        cached_ids = cache.get("ids", pa.array([], pa.binary()))
        # Build the hash table on the batch vocabulary, since it is the smaller side.
        matches = pc.index_in(cached_pretokens, value_set=vocabulary)
        hit_indices = matches.drop_null().to_numpy()
        is_new = np.ones(len(vocabulary), bool)
        is_new[hit_indices] = False
        new_pretokens = vocabulary.filter(is_new)
        new_ids = pa.array(
            [self._packed_ids(pretoken) for pretoken in new_pretokens.to_pylist()],
            pa.binary(),
        )

        # No eviction: frequent pre-tokens appear early, so those first seen after the cache fills are mostly rare.
        if cached_pretokens.nbytes + cached_ids.nbytes < MAX_CACHE_BYTES:
            is_cacheable = pc.less_equal(
                pc.utf8_length(new_pretokens), MAX_CACHED_LENGTH
            )
            cache["pretokens"] = pa.concat_arrays(
                [cached_pretokens, new_pretokens.filter(is_cacheable)]
            )
            cache["ids"] = pa.concat_arrays([cached_ids, new_ids.filter(is_cacheable)])
        packed_ids = pa.concat_arrays([cached_ids.filter(matches.is_valid()), new_ids])
        data, offsets = flatten_bytes(
            packed_ids.take(np.argsort(np.append(hit_indices, np.flatnonzero(is_new))))
        )
        return expand_terms(pretokens, data.view(np.uint32), offsets // 4)

    def _packed_ids(self, pretoken: str) -> bytes:
        ids = (
            [self._added[pretoken]]
            if pretoken in self._added
            else [token.id for token in self._tokenize(pretoken)]
        )
        return array("I", ids).tobytes()

    def _spaced(self, words: pa.Array) -> pa.Array:
        """Convert each word to space-separated pre-tokens. Only non-plain words fall back to ``tokenizers``."""
        stems = pc.utf8_lower(pc.ascii_rtrim(words, PUNCTUATION))
        punctuation = pc.utf8_ltrim(words, LETTERS)
        delimited = pc.binary_join_element_wise(_to_byte_level(stems), punctuation, " ")
        needs_fallback = pc.invert(pc.match_substring_regex(words, PLAIN_WORD_PATTERN))
        fallback_values = [
            " ".join(self._split_one(word))
            for word in words.filter(needs_fallback).to_pylist()
        ]
        return pc.replace_with_mask(
            delimited, needs_fallback, pa.array(fallback_values, pa.string())
        )

    def _split_one(self, text: str) -> list[str]:
        pretokens = []
        for part in filter(None, self._around_added.split(text)):
            if part in self._added:
                pretokens.append(part)
            else:
                normalized = (
                    part
                    if self._normalizer is None
                    else self._normalizer.normalize_str(part)
                )
                pretokens += [
                    pretoken
                    for pretoken, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return pretokens


def _settings(component: object) -> dict:
    return {} if component is None else json.loads(component.__getstate__())


def _to_byte_level(words: pa.Array) -> pa.Array:
    """Map words to the byte-level alphabet, where every byte outside printable ASCII becomes a two-byte character."""
    data, offsets = flatten_bytes(words)
    encoded = codecs.charmap_decode(data.tobytes(), "strict", BYTE_LEVEL_ALPHABET)[
        0
    ].encode()
    offsets = offsets + lengths_to_offsets((data < 0x21) | (data > 0x7E))[offsets]
    return pa.StringArray.from_buffers(
        len(words), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(encoded)
    )
