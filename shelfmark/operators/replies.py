"""Persistent cache of model replies, to avoid paying for the same request twice.

The cache is one Parquet table per model, keyed by the SHA-256 of the request. A run deduplicates its
requests and sends the cache misses in slices. Each slice runs as one job, whose tasks call the model from a
bounded thread pool, and is appended to the cache on completion. Pending requests are derived from the cache
contents, so a new session can resume an interrupted run without any other state.
"""

from __future__ import annotations

import hashlib
import logging
import random
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    expr,
    isnotnull,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from shelfmark.functions.errors import is_instance_by_name
from shelfmark.models.hosted import NO_REPLY_ERROR, RateLimited, RequestRefused
from shelfmark.operators.numbering import with_running_totals
from shelfmark.session import (
    NARROW_ROW_BYTES,
    SizeLimits,
    broadcast_within_limit,
    checkpoint_with_metrics,
    prepare_join_lookup,
    new_scratch_folder,
)
from shelfmark.sources.filesystem import Location
from shelfmark.sources.tables import empty_dataframe

log = logging.getLogger(__name__)

# Sets the cache folder for all models that define ``concurrency``. If unset, replies are cached for one job only.
REPLY_CACHE_CONF_KEY = "spark.shelfmark.replyStore"

DEFAULT_CONCURRENCY = 8

# Caps the number of jobs per run; larger runs use larger slices.
MAX_SLICES = 256

# Metadata stored with each reply: its batch, its approximate size and the label of the run that paid for it.
BATCH_METADATA_SCHEMA = "batch_id string, batch_size int, n_bytes bigint"
CACHED_REPLY_SCHEMA = (
    "key binary, reply {reply_type}, "
    + BATCH_METADATA_SCHEMA
    + ", paid_in string, saved_at timestamp"
)


class RunAbortedError(RuntimeError):
    """Raised when the model fails or the budget is exhausted. Replies so far are cached, so the run can be resumed."""


class CallReport(NamedTuple):
    """Run metrics: ``n_sent`` distinct requests were sent in ``n_calls`` calls; ``n_reused`` rows reused a result."""

    n_sent: int
    n_reused: int
    n_refused: int
    n_calls: int


@dataclass(frozen=True)
class ReplyCache:
    """A reply cache stored in ``folder``, with concurrency, retry and budget settings for cache misses.

    At most ``concurrency`` calls are in flight at once, defaulting to the model's own limit. A call that raises
    ``RateLimited`` is tried up to ``attempts`` times with exponential backoff. A run stops after sending
    ``budget`` requests. New replies are tagged with ``label``.
    """

    folder: str
    concurrency: int | None = None
    label: str | None = None
    budget: int | None = None
    attempts: int = 8
    first_backoff: float = 1.0

    @staticmethod
    def of(spark: SparkSession, model: object) -> ReplyCache | None:
        """Return the model's cache, or ``None`` for a free model that can be called directly on the executors."""
        if isinstance(model, CachedModel):
            return model.store
        if getattr(model, "concurrency", None):
            return ReplyCache(
                spark.conf.get(REPLY_CACHE_CONF_KEY, None)
                or new_scratch_folder(spark, "replies")
            )
        return None

    def around(self, model: Callable, name: str | None = None) -> CachedModel:
        """Wrap the model so every job calls it through this cache. ``name`` is required if the model has none."""
        identity = name or _model_cache_key(model)
        return CachedModel(
            model,
            self,
            name or model.name,
            identity,
            getattr(model, "concurrency", None),
        )

    def ask(
        self,
        df: DataFrame,
        request: Column,
        model: Callable,
        reply_type: str,
        batch_size: int | None = None,
    ) -> tuple[DataFrame, CallReport]:
        """Add a ``_call`` struct with the ``reply`` to each non-null request, or the ``error`` if it was rejected.

        If ``batch_size`` is set, the model takes a list of up to that many requests and returns one reply for each.
        Rejections are not cached, so the next run retries them.
        """
        spark = df.sparkSession
        table_id = hashlib.sha256(
            f"{_model_cache_key(model)}\n{reply_type}".encode()
        ).hexdigest()
        table = _ReplyTable(
            spark,
            f"{self.folder}/{table_id}",
            CACHED_REPLY_SCHEMA.format(reply_type=reply_type),
        )
        key = when(isnotnull("_request"), unhex(sha2(to_json(struct("_request")), 256)))
        keyed = df.withColumn("_request", request).withColumn("_key", key)
        keyed, metrics = checkpoint_with_metrics(keyed, n_requests=count("_key"))
        requests = keyed.selectExpr("_key AS key", "_request AS request").where(
            isnotnull("key")
        )

        cache_misses = requests.dropDuplicates(["key"]).join(
            table.read(), "key", "left_anti"
        )
        caller = _ModelCaller(
            model, to_arrow_type(DataType.fromDDL(reply_type)), batch_size, self
        )
        rejections, n_sent, n_rejected = self._send(
            cache_misses, caller, table, reply_type
        )
        report = CallReport(
            n_sent,
            metrics["n_requests"] - n_sent,
            n_rejected,
            ceil(n_sent / (batch_size or 1)),
        )
        log.info("%s", report)

        request_keys = broadcast_within_limit(
            requests.select("key").distinct(),
            2 * NARROW_ROW_BYTES * metrics["n_requests"],
        )
        cached = (
            table.read()
            .join(request_keys, "key", "left_semi")
            .withColumn("error", lit(None).cast("string"))
        )
        results = reduce(
            lambda acc, x: acc.unionByName(x, allowMissingColumns=True),
            rejections,
            cached,
        )
        # Concurrent runs may have cached the same request twice. Deduplicate by keeping the earliest reply.
        earliest_call = min_by(
            struct(*cached.drop("key", "saved_at").columns),
            struct("saved_at", "batch_id"),
        )
        calls = prepare_join_lookup(
            results.groupBy(col("key").alias("_key")).agg(earliest_call.alias("_call")),
            col("_call.n_bytes"),
        )
        return keyed.join(calls, "_key", "left").drop("_key", "_request"), report

    def _send(
        self,
        cache_misses: DataFrame,
        caller: _ModelCaller,
        table: _ReplyTable,
        reply_type: str,
    ) -> tuple[list[DataFrame], int, int]:
        """Send requests in slices and cache the replies. Return the rejections and the sent and rejected counts."""
        spark = cache_misses.sparkSession
        staging_folder = new_scratch_folder(cache_misses.sparkSession, "requests")
        # Row numbers increase across the files, so each slice can skip data outside its range.
        numbered = with_running_totals(cache_misses, "number")
        numbered.write.parquet(staging_folder)
        numbered = spark.read.schema(numbered.schema).parquet(staging_folder)
        n_misses = numbered.count()
        batch_size = caller.batch_size or 1
        n_allowed = n_misses if self.budget is None else min(n_misses, self.budget)

        concurrency = (
            self.concurrency
            or getattr(caller.model, "concurrency", None)
            or DEFAULT_CONCURRENCY
        )
        n_threads = ceil(concurrency / spark.sparkContext.defaultParallelism)
        n_tasks = concurrency // n_threads
        slice_size = batch_size * max(
            concurrency * SizeLimits.of(spark).task_calls,
            ceil(n_allowed / batch_size / MAX_SLICES),
        )
        partition_id = expr(f"int(number div {batch_size} % {n_tasks})")
        schema = f"key binary, reply {reply_type}, error string, failure string, {BATCH_METADATA_SCHEMA}"

        rejections, n_rejected = [], 0
        for start in range(0, n_allowed, slice_size):
            slice_df = numbered.where(
                col("number").between(start, min(start + slice_size, n_allowed) - 1)
            )
            results = slice_df.repartitionById(n_tasks, partition_id).mapInArrow(
                lambda batches: caller.send(batches, n_threads), schema
            )
            results, metrics = checkpoint_with_metrics(
                results, n_refused=count("error"), failure=F.max("failure")
            )
            table.append(
                results.where(isnotnull("reply")).drop("error", "failure"), self.label
            )
            if metrics["failure"]:
                raise RunAbortedError(
                    f"The model failed with {metrics['failure']}. Its replies so far are saved."
                )
            if metrics["n_refused"]:
                rejections.append(results.where(isnotnull("error")).drop("failure"))
                n_rejected += metrics["n_refused"]
        if n_allowed < n_misses:
            raise RunAbortedError(
                f"The budget is spent with {n_misses - n_allowed} requests still to send."
            )
        return rejections, n_misses, n_rejected


@dataclass(frozen=True)
class CachedModel:
    """A model paired with its reply cache, usable as a drop-in replacement for the model."""

    model: Callable
    store: ReplyCache
    name: str
    identity: str
    concurrency: int | None

    def __call__(self, request):
        return self.model(request)


class _ReplyTable(NamedTuple):
    spark: SparkSession
    folder: str
    schema: str

    def read(self) -> DataFrame:
        if not Location(self.spark, self.folder).exists():
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.folder)

    def append(self, replies: DataFrame, label: str | None) -> None:
        audit_columns = {
            "paid_in": lit(label).cast("string"),
            "saved_at": current_timestamp(),
        }
        replies.withColumns(audit_columns).write.parquet(self.folder, "append")


@dataclass(frozen=True)
class _ModelCaller:
    """Executes the model calls for a single Spark task."""

    model: Callable
    reply_type: pa.DataType
    batch_size: int | None
    terms: ReplyCache

    def send(
        self, batches: Iterator[pa.RecordBatch], n_threads: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each request's result. A failure stops further calls but not the task, so paid replies aren't lost."""
        failures, batch_size = [], self.batch_size or 1

        def call_model(requests: list) -> list[dict]:
            if not failures:
                try:
                    metadata = {
                        "batch_id": uuid.uuid4().hex,
                        "batch_size": len(requests),
                    }
                    return [result | metadata for result in self._outcomes(requests)]
                except Exception as error:
                    failures.append(repr(error))
            return [{"failure": failures[0]}] * len(requests)

        with ThreadPoolExecutor(n_threads) as pool:
            for batch in filter(len, batches):
                requests = batch["request"].to_pylist()
                request_batches = (
                    requests[start : start + batch_size]
                    for start in range(0, len(requests), batch_size)
                )
                yield self._as_rows(
                    batch["key"],
                    [
                        result
                        for results in pool.map(call_model, request_batches)
                        for result in results
                    ],
                )

    def _outcomes(self, requests: list) -> list[dict]:
        """Return one result per request. If the model rejects a batch, retry its requests individually."""
        try:
            replies = (
                self._patiently(requests)
                if self.batch_size
                else [self._patiently(requests[0])]
            )
        except Exception as error:
            if not is_instance_by_name(error, RequestRefused):
                raise
            return (
                [self._outcomes([request])[0] for request in requests]
                if len(requests) > 1
                else [{"error": str(error)}]
            )
        if len(replies) != len(requests):
            raise ValueError(
                f"The model returned {len(replies)} replies to {len(requests)} requests."
            )
        return list(map(self._typed, replies))

    def _patiently(self, request):
        for attempt in range(1, self.terms.attempts):
            try:
                return self.model(request)
            except Exception as error:
                if not is_instance_by_name(error, RateLimited):
                    raise
                time.sleep(
                    error.retry_after
                    or self.terms.first_backoff
                    * 2 ** (attempt - 1)
                    * random.uniform(0.5, 1)
                )
        return self.model(request)

    def _typed(self, reply) -> dict:
        try:
            return (
                {"error": NO_REPLY_ERROR}
                if reply is None
                else {"reply": pa.array([reply], self.reply_type)}
            )
        except (pa.ArrowTypeError, pa.ArrowInvalid) as error:
            return {"error": str(error)}

    def _as_rows(self, keys: pa.Array, results: list[dict]) -> pa.RecordBatch:
        def build_column(name: str, data_type: pa.DataType) -> pa.Array:
            return pa.array([result.get(name) for result in results], data_type)

        null_reply = pa.nulls(1, self.reply_type)
        replies = pa.concat_arrays(
            [result.get("reply", null_reply) for result in results]
        )
        return pa.record_batch(
            {
                "key": keys,
                "reply": replies,
                **{
                    name: build_column(name, pa.string())
                    for name in ("error", "failure", "batch_id")
                },
                "batch_size": build_column("batch_size", pa.int32()),
                "n_bytes": pa.repeat(ceil(replies.nbytes / len(replies)), len(replies)),
            }
        )


def _model_cache_key(model: object) -> str:
    """Return the key that identifies a model in the cache. ``__name__`` is not used, since it is often not unique."""
    if identity := getattr(model, "identity", None) or getattr(model, "name", None):
        return identity
    raise ValueError(
        "A model whose replies are saved needs a name that changes whenever its replies would."
    )
