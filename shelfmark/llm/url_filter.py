"""Allow or block URLs using a sort-merge range join against a rules table.

Reversing a host's labels gives a key that is prefixed by the key of every parent domain: the interval for
``net.example.`` contains ``net.example.blog.``. These intervals are either nested or disjoint, so a single
pass over rules and URLs in key order only needs a stack of the active rules.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    pmod,
    regexp_extract,
    reverse,
    sequence,
    split,
    translate,
)

from shelfmark.llm.corpus import get_shuffle_partitions

RULES_SCHEMA = "host string, path string, verdict string"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

SAMPLES_PER_RANGE = 50
MAX_BOUND_LENGTH = 256

RangeBound = tuple[str, int]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for the ``url`` of each page.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. A row of ``rules`` (``host``, ``path``, ``verdict``) matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with ties
    broken by the longer host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Both tables may be large. URLs are range-partitioned evenly, with salting to split hot hosts, and each rule
    is replicated to every range it overlaps. A task holds only one host's and its parents' rules at a time.

    A URL that is null or lacks ``://`` has an empty host and path. Rows are evaluated independently, so null
    ids and duplicates are preserved. Rules without a host or verdict are ignored, a null path is treated as
    empty, and ``block`` overrides ``allow`` for the same rule. Either table may be empty. Long URLs are
    not truncated, and other columns are ignored.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    urls = pages.select(
        col("page_id").cast("long").alias("page_id"),
        _ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumns(
        {
            "key": _reversed_host_key("host"),
            "salt": pmod(F.hash("page_id", "path"), lit(1 << 30)),
        }
    )
    bounds = pages.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(urls, pages.count())
    )

    @arrow_udf("int")
    def get_range_id(keys: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            [
                bisect_left(bounds.value, pair)
                for pair in zip(keys.to_pylist(), salts.to_pylist())
            ],
            pa.int32(),
        )

    intervals = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    # "/" follows "." in code point order, so a key with that suffix is an upper bound for all of its subdomains.
    first, last = (
        get_range_id(_reversed_host_key("host", suffix), lit(-1)) for suffix in "./"
    )
    intervals = intervals.withColumn("key", _reversed_host_key("host")).withColumn(
        "range", explode(sequence(first, last))
    )
    points = urls.withColumn("range", get_range_id("key", "salt")).drop("salt")

    joined_df = (
        points.unionByName(intervals, allowMissingColumns=True)
        .repartitionById(len(bounds.value) + 1, col("range"))
        .sortWithinPartitions("key", col("verdict").asc_nulls_last())
        .mapInArrow(
            _merge_rules_with_urls,
            "page_id long, host string, path string, rule string, verdict string",
        )
    )
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _reversed_host_key(host_col: str, suffix: str = ".") -> Column:
    return concat(array_join(reverse(split(host_col, r"\.")), "."), lit(suffix))


def _compute_range_bounds(urls: DataFrame, n_urls: int) -> list[RangeBound]:
    """Estimate (key, salt) quantiles from a bounded sample. The bounds affect partition balance, not the result."""
    n_ranges = get_shuffle_partitions(urls)
    fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / max(1, n_urls))
    sample = sorted(
        map(
            tuple,
            urls.sample(fraction, 0)
            .select(left("key", lit(MAX_BOUND_LENGTH)), "salt")
            .collect(),
        )
    )
    return (
        sorted({sample[len(sample) * i // n_ranges] for i in range(1, n_ranges)})
        if sample
        else []
    )


def _merge_rules_with_urls(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge rules (rows with a non-null verdict) with the URLs that follow them in key order."""
    stack: list[_HostRules] = []
    for batch in batches:
        best_matches = []
        for key, host, path, verdict in zip(
            *batch.select(["key", "host", "path", "verdict"]).to_pydict().values()
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                matches = filter(
                    None, (rules.longest_fit(path) for rules in reversed(stack))
                )
                best_matches.append(
                    max(matches, key=lambda match: len(match[0]), default=(None, None))
                )
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls = urls.append_column(
            "rule", pa.array([rule for rule, _ in best_matches], pa.string())
        )
        yield urls.append_column(
            "verdict", pa.array([verdict for _, verdict in best_matches], pa.string())
        )


class _HostRules:
    """Path prefix rules for a single host."""

    def __init__(self, key: str, host: str):
        self.key, self._host = key, host
        self._verdicts: dict[str, str] = {}
        self._lengths: set[int] = set()

    def add(self, path: str, verdict: str) -> None:
        self._verdicts[path] = verdict
        self._lengths.add(len(path))

    def longest_fit(self, path: str) -> tuple[str, str] | None:
        """Return the rule and verdict of the longest prefix match for ``path``, or ``None``."""
        prefix = max(
            (path[:n] for n in self._lengths if path[:n] in self._verdicts),
            key=len,
            default=None,
        )
        return None if prefix is None else (self._host + prefix, self._verdicts[prefix])
