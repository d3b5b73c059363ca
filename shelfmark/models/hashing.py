"""The built-in embedder: token counts by hash slot. It needs no training and no outside service."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    concat,
    conv,
    expr,
    flatten,
    get,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    substring,
    transform,
)

from shelfmark.functions.binding import bind
from shelfmark.functions.text import tokens
from shelfmark.functions.vectors import DEFAULT_DIMENSION

# Takes a list of texts and returns one vector for each, in order.
Embedder = Callable[[list[str]], Sequence[Sequence[float]]]

TOKEN_PATTERN = re.compile(r"[^\W_]+")

# Bounds on the words whose slots a task remembers.
MAX_CACHED_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 40


class TokenHasher(dict):
    """Gives each token the first 8 hex digits of its MD5, modulo ``n_slots``.

    No token spans white space, so the slots are remembered per word as it is written. Most of a
    text then costs one lookup per word, with no lower-casing, pattern matching or hashing.
    """

    def __init__(self, n_slots: int):
        super().__init__()
        self.n_slots = n_slots

    def of_text(self, text: str) -> np.ndarray:
        """The slot of each run of letters and numbers in the lower-cased text."""
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), np.int64)

    def __missing__(self, word: str) -> bytes:
        digests = (
            hashlib.md5(token.encode(), usedforsecurity=False)
            for token in TOKEN_PATTERN.findall(word.lower())
        )
        slots = np.array(
            [int(digest.hexdigest()[:8], 16) % self.n_slots for digest in digests],
            np.int64,
        ).tobytes()
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = slots
        return slots


class HashingEmbedder:
    """Entry ``i`` of a text's vector counts its tokens with slot ``i``.

    Jobs use its columns, which run in the JVM. Calling the embedder serves texts that are at hand in Python.
    """

    name = "builtin"

    def __init__(self, width: int = DEFAULT_DIMENSION):
        self.width = width
        self._slots = TokenHasher(width)

    def __call__(self, texts: list[str]) -> np.ndarray:
        return np.array(
            [
                np.bincount(self._slots.of_text(text), minlength=self.width)
                for text in texts
            ],
            np.float32,
        )

    def slot_column(self, text: Column | str) -> Column:
        """The slot of each of a text's tokens; a null text has none."""

        def slot(token: Column) -> Column:
            return (
                conv(substring(md5(token), 1, 8), 16, 10).cast("bigint") % self.width
            ).cast("int")

        return transform(tokens(text), slot)

    def as_column(self, text: Column | str) -> Column:
        """The vector of each text, within its row; a null text counts as empty.

        The tokens' slots are sorted, and each run of equal ones becomes the zeros before it and its length. One
        more slot past the end brings the last zeros.
        """

        def counted(slots: Column) -> Column:
            def entries(ends: Column) -> Column:
                def of_run(end: Column, number: Column) -> Column:
                    last = coalesce(get(ends, number - 1), lit(-1))
                    n_zeros = slots[end] - coalesce(get(slots, last), lit(-1)) - 1
                    return concat(
                        array_repeat(expr("0F"), n_zeros),
                        array((end - last).cast("float")),
                    )

                return flatten(transform(ends, of_run))

            places = sequence(lit(0), size(slots) - 1)
            return bind(
                F.filter(places, lambda at: ~slots[at].eqNullSafe(get(slots, at + 1))),
                entries,
            )

        slots = sort_array(concat(self.slot_column(text), array(lit(self.width))))
        return F.slice(bind(slots, counted), 1, self.width)
