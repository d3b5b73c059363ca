import string
import zlib

import pytest
from pyspark.sql.functions import col, crc32, when

from shelfmark.llm.language import (
    _build_compressor,
    drop_unidentified,
    identify_languages,
    train_dictionaries,
)
from shelfmark.llm.queries import language_predictions
from shelfmark.sources.tables import load
from tests.llm.samples import (
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import collect_dicts, get_executed_plan, table, collect_tuples

NORTH = generate_prose(1, 600, "kthrn")
SOUTH = generate_prose(2, 600, "aeiolm")
DICTIONARIES = {"north": NORTH.lower().encode(), "south": SOUTH.lower().encode()}


def test_held_out_accuracy_and_false_rejection_rate(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in table(data_dir, "documents")}
    clean_ids = {
        row["doc_id"] for row in table(data_dir, "labels") if row["quality"] == 1
    }
    rows = collect_dicts(language_predictions(spark, data_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(docs_by_id)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    held_out = [
        row
        for row in rows
        if row["held_out"]
        and docs_by_id[row["doc_id"]]["text"]
        and docs_by_id[row["doc_id"]]["lang"]
    ]
    assert sum(
        row["lang_pred"] == docs_by_id[row["doc_id"]]["lang"] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(
        row["rejected"] for row in held_out if row["doc_id"] in clean_ids
    ) <= 0.005 * len(held_out)


def naive_detect_language(text, dictionaries):
    """Compress the text frame by frame with each language's dictionary and compare the two smallest sizes."""
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0, True
    data = "".join(
        char for char in text.lower() if char not in string.punctuation + string.digits
    ).encode()
    frames = [
        b" " + data[i : i + 2048] + b" " + bytes(32) for i in range(0, len(data), 2048)
    ]
    sizes = {
        lang: sum(
            len(_build_compressor(dictionary).compress(frame)) for frame in frames
        )
        for lang, dictionary in dictionaries.items()
    }
    best, second_best = sorted(sizes.values())[:2]
    return (
        min(sizes, key=sizes.get),
        1 - best / second_best,
        1 - best / second_best < 0.02,
    )


def test_predictions_match_compressing_each_text_separately(spark):
    dictionaries = {
        **DICTIONARIES,
        "east": generate_prose(3, 600, "éüsvaz").lower().encode(),
    }
    texts = [
        None,
        "",
        "42!",
        "漢字",
        *(f"{NORTH[:offset]} 7, {SOUTH[offset:]}" for offset in range(0, 3000, 150)),
    ]
    texts += [
        generate_prose(seed, 3**seed, letters)
        for seed in range(8)
        for letters in ("kthrn", "éüsvaz", "kaéh")
    ]
    predictions = collect_tuples(
        identify_languages(documents(spark, texts), dictionaries)
    )
    assert sorted(predictions) == [
        (doc_id, *naive_detect_language(text, dictionaries))
        for doc_id, text in enumerate(texts)
    ]
    assert {row[1] for row in predictions} == {"und", *dictionaries} and any(
        row[3] and row[2] for row in predictions
    )


def test_exceeding_max_languages_raises(spark):
    docs_df = documents(
        spark, [(doc_id, NORTH, f"lang{doc_id}") for doc_id in range(3)]
    )
    assert len(train_dictionaries(docs_df, max_languages=3)) == 3
    with pytest.raises(ValueError, match="max_languages"):
        train_dictionaries(docs_df, max_languages=2)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = load(spark, data_dir, "documents").withColumn(
        "lang", when(is_held_out, "secret").otherwise(col("lang"))
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sort_rows(
        collect_tuples(language_predictions(spark, str(tmp_path)))
    ) == sort_rows(collect_tuples(language_predictions(spark, data_dir)))


def test_edge_case_rows(spark):
    rows = [
        (0, None),
        (1, ""),
        (2, "12 + 3 🙂"),
        (None, NORTH[:300].upper()),
        (4, SOUTH[:300]),
        (4, SOUTH[:300]),
    ]
    # The prediction must be based on the full text, not just a prefix.
    rows += [(5, NORTH + SOUTH * 100)]
    predictions = collect_dicts(
        identify_languages(
            add_conflicting_columns(documents(spark, rows)), DICTIONARIES
        )
    )
    assert [
        (row["doc_id"], row["lang_pred"], row["rejected"]) for row in predictions
    ] == [
        *((doc_id, "und", True) for doc_id in range(3)),
        (None, "north", False),
        (4, "south", False),
        (4, "south", False),
        (5, "south", False),
    ]
    assert [row["score"] for row in predictions[:3]] == [0, 0, 0]


def test_rejects_low_margins_and_breaks_ties_by_first_language(spark):
    predictions = collect_tuples(
        identify_languages(documents(spark, ["漢字かな交じり文"]), DICTIONARIES)
    )
    assert predictions == [(0, "north", 0.0, True)]


def test_filter_preserves_columns_fills_missing_languages_and_runs_udf_once(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(0, NORTH, None), (1, SOUTH, "given"), (2, None, "north")])
    )
    filtered_df = drop_unidentified(docs_df, DICTIONARIES)
    assert (
        filtered_df.columns == docs_df.columns
        and get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert collect_tuples(filtered_df.select("doc_id", "lang")) == [
        (0, "north"),
        (1, "given"),
    ]


def test_minimal_or_empty_training_data(spark):
    docs_df = add_conflicting_columns(
        documents(
            spark,
            [
                (0, NORTH[:390], "north"),
                (1, SOUTH, None),
                (2, None, "x"),
                (3, "1", "y"),
            ],
        )
    )
    dictionaries = train_dictionaries(docs_df)
    assert list(dictionaries) == ["north"]
    assert [
        row["rejected"]
        for row in collect_dicts(identify_languages(docs_df, dictionaries))
    ] == [False, True, True, True]
    assert train_dictionaries(documents(spark, [])) == {}
    assert {
        row["lang_pred"] for row in collect_dicts(identify_languages(docs_df, {}))
    } == {"und"}
    assert identify_languages(documents(spark, []), DICTIONARIES).isEmpty()
