"""A dense embedder trained on the corpus itself, using latent semantic analysis of hashed TF-IDF.

Feature hashing keeps the model size fixed regardless of vocabulary size. Training takes two passes
over all chunks, and each collects only fixed-size aggregates to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from shelfmark.functions.matrices import to_matrix, to_vectors, normalize_rows
from shelfmark.models.hashing import TokenHasher

N_HASH_BUCKETS = 1 << 18
SKETCH_DIM = 1024
DEFAULT_EMBEDDING_DIM = 256
N_BANDS = 256

# Weight of the raw sketch in the projection, so that words outside all retained topics still get a nonzero vector.
SKETCH_TRACE = 1e-3


class LatentEmbedder:
    """Weights a text's words by IDF (``rarity``), hashes them into a sketch and projects it onto ``topics``."""

    def __init__(self, rarity: np.ndarray, topics: np.ndarray | None = None):
        self.rarity, self.topics = rarity, topics
        self._slots = TokenHasher(N_HASH_BUCKETS)

    @property
    def name(self) -> str:
        """Model name, including a hash of ``topics`` because each fit produces its own embedding space."""
        return f"latent-{hashlib.sha256(self.topics.tobytes()).hexdigest()[:12]}"

    def __call__(self, texts: list[str]) -> np.ndarray:
        """Return L2-normalized embeddings. A text with no known words gets a zero vector."""
        return normalize_rows(self.sketch(texts) @ self.topics)

    def sketch(self, texts: list[str]) -> np.ndarray:
        """Return sublinear TF-IDF vectors, hashed to ``SKETCH_DIM`` dimensions and L2-normalized."""
        sketches = np.empty((len(texts), SKETCH_DIM))
        for row, text in enumerate(texts):
            buckets, counts = np.unique(self._slots.of_text(text), return_counts=True)
            sketches[row] = np.bincount(
                buckets % SKETCH_DIM,
                (1 + np.log(counts)) * self.rarity[buckets],
                SKETCH_DIM,
            )
        return normalize_rows(sketches)

    @classmethod
    def fit(
        cls, chunks: DataFrame, width: int = DEFAULT_EMBEDDING_DIM
    ) -> LatentEmbedder:
        """Fit the model on the ``chunk`` column."""
        if not 1 <= width <= SKETCH_DIM:
            raise ValueError(f"The width must be between 1 and {SKETCH_DIM}.")
        texts = chunks.select("chunk").filter(isnotnull("chunk"))
        idf = _compute_idf(texts)
        _, eigenvectors = np.linalg.eigh(_compute_second_moments(texts, cls(idf)))
        residual = np.eye(width)[np.arange(SKETCH_DIM) % width] * SKETCH_TRACE
        return cls(idf, eigenvectors[:, ::-1][:, :width] + residual)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory as Parquet, with one row per sketch dimension."""
        columns = {
            "entry": np.arange(SKETCH_DIM),
            "rarity": to_vectors(self.rarity.reshape(-1, SKETCH_DIM).T),
            "topics": to_vectors(self.topics),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatentEmbedder:
        model_df = spark.read.schema(
            "entry bigint, rarity array<float>, topics array<double>"
        ).parquet(path)
        table = model_df.toArrow().sort_by("entry")
        return cls(to_matrix(table["rarity"]).T.ravel(), to_matrix(table["topics"]))


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Return the inverse document frequency of each hash bucket, or 0 for unused buckets."""

    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra element after the last bucket holds the chunk count.
        hasher = TokenHasher(N_HASH_BUCKETS)
        counts = np.zeros(N_HASH_BUCKETS + 1, np.int64)
        for batch in batches:
            counts[N_HASH_BUCKETS] += len(batch)
            for text in batch["chunk"].to_pylist():
                counts[np.unique(hasher.of_text(text))] += 1
        yield pa.record_batch({"slot": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        texts.mapInArrow(count_doc_freq, "slot bigint, n bigint")
        .groupBy("slot")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.bincount(
        totals["slot"].to_numpy(), totals["n"].to_numpy(), N_HASH_BUCKETS + 1
    )
    doc_freq = counts[:N_HASH_BUCKETS]
    n_chunks = counts[N_HASH_BUCKETS]
    return np.where(
        doc_freq > 0, np.log1p(n_chunks / np.maximum(doc_freq, 1)), 0
    ).astype(np.float32)


def _compute_second_moments(texts: DataFrame, embedder: LatentEmbedder) -> np.ndarray:
    """Return the Gram matrix: the sum over all chunks of each sketch's outer product with itself.

    Each task computes a partial sum for its partition. The partial matrices are then aggregated by row band.
    """

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((SKETCH_DIM, SKETCH_DIM))
        for batch in batches:
            sketches = embedder.sketch(batch["chunk"].to_pylist())
            moments += sketches.T @ sketches
        bands = [band.tobytes() for band in np.split(moments, N_BANDS)]
        yield pa.record_batch({"band": np.arange(N_BANDS), "sums": bands})

    def sum_band(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(sums.as_buffer())
            for batch in batches
            for sums in batch["sums"]
        )
        yield pa.record_batch({"band": [key[0].as_py()], "sums": [total.tobytes()]})

    schema = "band bigint, sums binary"
    moments = np.zeros((N_BANDS, SKETCH_DIM**2 // N_BANDS))
    for band, sums in (
        texts.mapInArrow(compute_partials, schema)
        .groupBy("band")
        .applyInArrow(sum_band, schema)
        .collect()
    ):
        moments[band] = np.frombuffer(sums)
    return moments.reshape(SKETCH_DIM, SKETCH_DIM)
