"""Low-latency answering of individual questions from a preloaded index.

Batch search runs separate Spark jobs for routing and metrics. These would dominate the latency of a single
question, so centroids are kept in memory and one job scans the probed inverted lists and ranks their entries.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, collect_list, lit, sort_array, struct

from shelfmark.functions.matrices import to_unit_vectors, to_vectors, normalize_rows
from shelfmark.functions.prompts import NO_ANSWER, scored_prompt
from shelfmark.functions.text import strip
from shelfmark.functions.vectors import quantize_score
from shelfmark.models.hashing import Embedder, HashingEmbedder
from shelfmark.models.hosted import ChatModel, RequestRefused
from shelfmark.operators.answers import select_best_sentence
from shelfmark.operators.index import (
    DEFAULT_PROBES,
    ENTRIES_PER_HIT,
    ROWS_PER_FILE,
    VectorIndex,
)
from shelfmark.operators.retrieval import ANSWER_K, index_search
from shelfmark.schemas import SOURCES_SCHEMA
from shelfmark.sources.tables import append_to_table, empty_dataframe, overwrite_table

# Chunk columns included in each source, if present in the index.
CITATION_COLUMNS = ("id", "path", "chunk", "char_start", "char_end", "pages")

REPLAY_SCHEMA = f"question_id bigint, question string, answer string, sources {SOURCES_SCHEMA}, seconds double"
REPLIES_PER_WRITE = 1000


@dataclass(frozen=True)
class Reply:
    """An ``answer``, its ``sources`` in descending score order, and the retrieval latency in ``seconds``."""

    answer: str
    sources: list[dict]
    seconds: float


class LoadedIndex:
    """A thread-safe handle for repeatedly querying a saved index.

    Always serves the version it loaded. ``embedder`` must match the one used to build the index; its name is
    enough if all questions have precomputed vectors. Without a ``chat`` model, answers are extractive.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_folder: str,
        embedder: Embedder | str | None = None,
        chat: ChatModel | None = None,
        n_probes: int = DEFAULT_PROBES,
    ):
        self._index = VectorIndex.load(spark, index_folder)
        self._index.require_embedder(embedder)
        self._embedder = embedder or HashingEmbedder()
        self._chat = chat
        self._n_probes = n_probes
        self._router = self._index.tree.router(n_probes)
        self._cited = [
            name for name in CITATION_COLUMNS if name in self._index.entries.columns
        ]

        # Build these expressions once, since constructing them takes longer than a search.
        self._order = [-quantize_score(col("score")), col("id")]
        sorted_hits = sort_array(
            collect_list(
                struct(*self._order, struct(*self._cited, "score").alias("source"))
            )
        )
        self._sources = sorted_hits["source"].alias("sources")
        question = col("question")
        sources = col("sources")
        self._wording = [
            strip(select_best_sentence(question, sources)["sentence"]).alias("quoted")
        ]
        if chat:
            self._wording.append(scored_prompt(question, sources).alias("prompt"))
        self._retrieve("", np.ones((1, self._index.width), np.float32), 1)

    def ask(
        self,
        question: str | None,
        vector: Sequence[float] | None = None,
        k: int = ANSWER_K,
    ) -> Reply:
        """Answer from the ``k`` nearest chunks. Without a valid query vector, return ``NO_ANSWER`` with no sources."""
        start_time = time.monotonic()
        query_matrix = self._usable_vector(question, vector)
        if query_matrix is None or k < 1:
            return Reply(NO_ANSWER, [], time.monotonic() - start_time)
        result = self._retrieve(question, query_matrix, k)
        elapsed_seconds = time.monotonic() - start_time
        return Reply(
            self._written(result) or result["quoted"] or NO_ANSWER,
            result["sources"],
            elapsed_seconds,
        )

    def _usable_vector(
        self, question: str | None, vector: Sequence[float] | None
    ) -> np.ndarray | None:
        if vector is None and question is not None:
            if isinstance(self._embedder, str):
                raise ValueError(
                    "A question without a vector needs the embedder itself, not just its name."
                )
            try:
                (vector,) = self._embedder([question])
            except RequestRefused:
                return None
        query_matrix = np.array([[] if vector is None else vector], np.float32)
        return (
            query_matrix
            if query_matrix.shape[1] == self._index.width
            and np.isfinite(query_matrix).all()
            else None
        )

    def _retrieve(self, question: str | None, query_matrix: np.ndarray, k: int) -> dict:
        top_k_df = self._scored(query_matrix, k).orderBy(self._order).limit(k)
        with_sources_df = top_k_df.agg(
            self._sources, lit(question).cast("string").alias("question")
        )
        return (
            with_sources_df.select("sources", *self._wording)
            .collect()[0]
            .asDict(recursive=True)
        )

    def _scored(self, query_matrix: np.ndarray, k: int) -> DataFrame:
        index = self._index
        if self._router is None:
            query_table = pa.table(
                {"question_id": [0], "embedding": to_vectors(query_matrix)}
            )
            return index_search(
                index.entries.sparkSession.createDataFrame(query_table),
                index,
                k=k,
                n_probes=self._n_probes,
            )
        (normalized_query,) = normalize_rows(query_matrix)

        @arrow_udf("double")
        def cosine_similarity(vectors: pa.Array) -> pa.Array:
            return pa.array(to_unit_vectors(vectors) @ normalized_query)

        candidates_df = index.entries.filter(
            index.layout.holding(self._router(query_matrix, k * ENTRIES_PER_HIT))
        )
        # A small index has one tiny file per core. Coalesce, as the overhead of a task per file outweighs the gain.
        n_partitions = ceil(
            (index.n_lists * index.layout.vectors_per_list + 1) / ROWS_PER_FILE
        )
        return candidates_df.coalesce(n_partitions).select(
            *self._cited, cosine_similarity("embedding").alias("score")
        )

    def _written(self, result: dict) -> str | None:
        try:
            return (
                self._chat(result["prompt"])
                if self._chat and result["sources"]
                else None
            )
        except RequestRefused:
            return None


def replay_questions(
    index: LoadedIndex, questions: DataFrame, table: str, n_threads: int = 4
) -> DataFrame:
    """Measure interactive latency by running each question individually on ``n_threads`` threads; save the replies.

    ``questions`` has ``question_id``, ``question`` and optionally ``embedding``. Runs one Spark job per question.
    For batch answering, use ``answer_from_index`` instead.
    """
    spark = questions.sparkSession
    has_embeddings = "embedding" in questions.columns

    def answer_row(row) -> tuple:
        reply = index.ask(
            row["question"], row["embedding"] or () if has_embeddings else None
        )
        return (
            row["question_id"],
            row["question"],
            reply.answer,
            reply.sources,
            reply.seconds,
        )

    overwrite_table(empty_dataframe(spark, REPLAY_SCHEMA), table)
    pending_rows = questions.toLocalIterator()
    with ThreadPoolExecutor(n_threads) as pool:
        while replies := list(
            pool.map(answer_row, islice(pending_rows, REPLIES_PER_WRITE))
        ):
            append_to_table(spark.createDataFrame(replies, REPLAY_SCHEMA), table)
    return spark.table(table)
