"""Identify embedders by their output. Names alone are ambiguous: all lambdas share the same name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from shelfmark.functions.matrices import normalize_rows
from shelfmark.models.hashing import Embedder, HashingEmbedder
from shelfmark.models.hosted import RequestRefused

# Texts that are embedded to build a fingerprint. Saved indexes depend on them, so they must never change.
PROBE_TEXTS = (
    "How often should the filter be replaced?",
    "WARNING: Disconnect the 230 V supply before opening the housing.\n\nTighten all six bolts to 12.5 Nm.",
    "Größe, qualité, размер, 尺寸: a quick brown fox jumps over the lazy dog",
)

# Maximum L2 distance between a model's unit vectors for the same text. Hosted models vary slightly between calls.
MAX_DISTANCE = 0.05


class EmbedderMismatchError(ValueError):
    """Raised when embedders differ. Their vectors are not comparable, even if the dimensions match."""


def model_name(model: Callable) -> str:
    """Return the model's display name for results and reports."""
    return getattr(model, "name", None) or getattr(
        model, "__name__", type(model).__name__
    )


@dataclass(frozen=True)
class EmbedderFingerprint:
    """An embedder's ``name``, if known, and its unit vector for each probe text, if the embedder was available.

    A probe text that the embedder rejects has an empty vector.
    """

    name: str | None = None
    vectors: Sequence[Sequence[float]] = ()

    @classmethod
    def of(
        cls, embedder: Embedder | EmbedderFingerprint | str | None
    ) -> EmbedderFingerprint:
        """Fingerprint an embedder. A string gives a name-only fingerprint, and ``None`` selects the built-in embedder."""
        if isinstance(embedder, EmbedderFingerprint | str):
            return cls(embedder) if isinstance(embedder, str) else embedder
        model = embedder or HashingEmbedder()
        return cls(
            model_name(model), [_embed_probe(model, text) for text in PROBE_TEXTS]
        )

    def require(
        self, embedder: Embedder | EmbedderFingerprint | str | None, artifact: str
    ) -> None:
        """Raise unless ``embedder`` matches this fingerprint. ``artifact`` names what stores the vectors in the error."""
        other = EmbedderFingerprint.of(embedder)
        if other.name != self.name:
            created_by = (
                f'the embedder "{self.name}"' if self.name else "an unknown embedder"
            )
            raise EmbedderMismatchError(
                f'The {artifact} was made by {created_by}, so it can\'t be used with "{other.name}".'
            )
        for expected, actual in zip(self.vectors, other.vectors):
            if len(expected) != len(actual):
                raise EmbedderMismatchError(
                    f"The embedder's vectors are {len(actual)} wide, but the {artifact}'s are {len(expected)}."
                )
            if not np.linalg.norm(np.subtract(expected, actual)) <= MAX_DISTANCE:
                raise EmbedderMismatchError(
                    f'This "{other.name}" gives other vectors than the one that made the {artifact}.'
                )


def _embed_probe(model: Embedder, text: str) -> list[float]:
    try:
        return (
            normalize_rows(np.nan_to_num(np.asarray(model([text]), np.float32)))[0]
            .round(5)
            .tolist()
        )
    except RequestRefused:
        return []
