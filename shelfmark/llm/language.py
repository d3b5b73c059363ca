"""Compression-based language identification: a text compresses best with the dictionary for its own language."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    create_map,
    desc,
    greatest,
    length,
    lit,
    row_number,
    substring,
    xxhash64,
)

from shelfmark.llm.corpus import doc_id, text_or_empty, row_as_struct

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# The sampling pre-filter keeps twice the target size plus about this many rows, so the final sample isn't undersized.
OVERSAMPLING_MARGIN = 32

# Compress in short frames; otherwise a long text would soon match against itself instead of the dictionary.
FRAME_BYTES = 2048

# Zstandard stores a frame uncompressed unless compression saves several bytes, which would hide the few matches in
# a very short text. Padding each frame with these zero bytes guarantees that minimum saving.
DICTIONARY_PREFIX = bytes(32)

# Punctuation and digits carry no language signal.
IGNORED_BYTES = (string.punctuation + string.digits).encode()

PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def train_dictionaries(
    docs: DataFrame,
    docs_per_language: int = 256,
    excerpt_chars: int = 1000,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from a bounded sample, most frequent language first.

    Samples ``docs_per_language`` rows by hash and takes ``excerpt_chars`` characters from the middle of each,
    where headers and footers are least likely. Rows are pre-filtered before the shuffle, so a dominant language
    doesn't become a hot key. Rows with a null language or no letters are skipped, and excerpts are deduplicated.

    Raises ``ValueError`` if there are more than ``max_languages`` languages, since each one adds a compression
    pass over every text.
    """
    text = text_or_empty()
    lang = col("lang").cast("string").alias("lang")
    labelled_docs = docs.filter(lang.isNotNull() & text.rlike(r"\p{L}"))
    lang_counts = (
        labelled_docs.groupBy(lang)
        .count()
        .orderBy(desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"The column lang holds more than {max_languages} languages. Raise max_languages."
        )

    count_by_lang = create_map(
        *(lit(value) for row in lang_counts for value in row)
    ).cast("map<string,bigint>")
    sample_key = xxhash64(doc_id(), text) / 2.0**64 + 0.5
    excerpt_start = greatest(lit(1), ((length(text) - excerpt_chars) / 2).cast("int"))
    excerpts = labelled_docs.filter(
        sample_key * count_by_lang[lang] <= 2 * docs_per_language + OVERSAMPLING_MARGIN
    ).select(
        lang,
        sample_key.alias("draw"),
        substring(text, excerpt_start, excerpt_chars).alias("excerpt"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "excerpt"))
    sample = excerpts.withColumn("rank", rank).filter(col("rank") <= docs_per_language)
    excerpts_by_lang = dict(
        sample.groupBy("lang").agg(array_sort(collect_set("excerpt"))).collect()
    )
    return {
        name: b" ".join(_normalize_texts(pa.array(excerpts_by_lang[name])))
        for name, _ in lang_counts
        if name in excerpts_by_lang
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each row, based only on its full text.

    ``lang_pred`` is the language with the smallest compressed size; ties go to the first in ``dictionaries``.
    ``score`` is the margin, from 0 to 1: the relative size reduction over the second-best language. With a single
    language, the baseline is compression without a dictionary. A margin below ``min_margin`` is ``rejected``.

    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected, as is every text if
    ``dictionaries`` is empty. Rows are classified independently without a shuffle, so null ids and duplicate
    rows are preserved, and empty input gives an empty result. Very long texts are compressed in full, frame by
    frame. Other columns are ignored.
    """
    prediction = _predict_language(docs.sparkSession, dictionaries, min_margin)
    return docs.select(doc_id(), prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, and fill null ``lang`` values with its prediction."""
    prediction = _predict_language(docs.sparkSession, dictionaries, min_margin)
    accepted_docs = docs.select(row_as_struct(), prediction.alias("verdict")).filter(
        ~col("verdict.rejected")
    )
    lang = coalesce("row.lang", "verdict.lang_pred")
    return accepted_docs.select(col("row").withField("lang", lang).alias("row")).select(
        "row.*"
    )


def _predict_language(
    spark: SparkSession, dictionaries: Mapping[str, bytes], min_margin: float
) -> Column:
    broadcast_dictionaries = spark.sparkContext.broadcast(dict(dictionaries))

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dictionaries.value.items()
        }
        baseline_compressor = _build_compressor(b"")
        for texts in batches:
            predictions = []
            for text, has_letter in zip(
                _normalize_texts(texts),
                pc.match_substring_regex(texts, r"\pL").to_pylist(),
            ):
                if not (has_letter and compressors):
                    predictions.append((UNDETERMINED, 0.0, True))
                    continue
                sizes = [
                    (_compressed_size(text, compressor), lang)
                    for lang, compressor in compressors.items()
                ]
                (best_size, lang), *others = sorted(sizes, key=itemgetter(0))
                margin = max(
                    0.0,
                    1
                    - best_size
                    / (
                        others[0][0]
                        if others
                        else _compressed_size(text, baseline_compressor)
                    ),
                )
                predictions.append((lang, margin, margin < min_margin))
            yield pa.array(predictions, PREDICTION_TYPE)

    # Mark the UDF nondeterministic, or the optimizer inlines it into downstream filters and compresses each text twice.
    return classify.asNondeterministic()(text_or_empty())


def _normalize_texts(texts: pa.Array) -> Iterator[bytes]:
    return (
        text.as_py().translate(None, IGNORED_BYTES)
        for text in pc.utf8_lower(texts).cast(pa.large_binary())
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor with fixed parameters, since compression level presets vary with dictionary size."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=4,
        hash_log=17,
        chain_log=17,
        window_log=20,
        write_content_size=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(text: bytes, compressor: zstandard.ZstdCompressor) -> int:
    frames = (
        b" %b %b" % (text[start : start + FRAME_BYTES], DICTIONARY_PREFIX)
        for start in range(0, len(text), FRAME_BYTES)
    )
    return sum(map(len, map(compressor.compress, frames)))
