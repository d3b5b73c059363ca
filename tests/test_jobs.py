"""End-to-end tests for the batch jobs, using a synthetic corpus of three manuals."""

import json
from functools import partial

import pytest
from pyspark.sql.functions import size

from shelfmark.functions.prompts import NO_ANSWER
from shelfmark.models.dry_run import (
    PNG_SIGNATURE,
    first_line_layout,
    illustrated_layout,
    rule_based_cleaner,
)
from shelfmark.models.fingerprint import PROBE_TEXTS, EmbedderMismatchError
from shelfmark.models.hashing import HashingEmbedder
from shelfmark.models.hosted import RequestRefused
from shelfmark.operators.answers import answer
from shelfmark.operators.images import read_image
from shelfmark.operators.index import VectorIndex
from shelfmark.plans.answer import answer_from_index, answer_from_pages
from shelfmark.plans.build import (
    BuildTables,
    IndexReport,
    PageTableReport,
    BuildConfig,
    build_from_files,
    build_from_parsed,
    build_from_vectors,
    build_page_table,
    switch_embedder,
)
from shelfmark.plans.refresh import (
    ChunkStore,
    DocumentStore,
    sync_index,
    refresh_chunks,
)
from shelfmark.plans.serve import open_agent
from shelfmark.schemas import SOURCES_SCHEMA
from tests import pdfs
from tests.support import (
    at,
    make_change,
    collect_dicts,
    make_table_df,
    get_executed_plan,
    collect_tuples,
)


@pytest.fixture
def landing(tmp_path):
    files = {
        "pump.pdf": pdfs.build_from_page_texts(
            "Read this first.", "", "Drain the pump weekly. Wear gloves."
        ),
        "copy of pump.pdf": pdfs.build_from_page_texts(
            "Read this first.", "", "Drain the pump weekly. Wear gloves."
        ),
        "lens.txt": b"Clean the lens with a dry cloth.",
        "blank.txt": b" \n",
        "cut.pdf": pdfs.build_from_page_texts("lost")[:-9],
    }
    (tmp_path / "landing").mkdir()
    for name, content in files.items():
        (tmp_path / "landing" / name).write_bytes(content)
    return str(tmp_path / "landing")


def test_build_from_files_is_idempotent_and_index_answers_questions(
    spark, landing, database, tmp_path
):
    tables = BuildTables.in_database(database)
    index_dir = str(tmp_path / "index")
    embedder = HashingEmbedder(64)
    for _ in range(2):
        report = build_from_files(
            spark, landing, tables, index_dir, BuildConfig(embedder=embedder)
        )
        assert report == IndexReport(
            n_chunks=3, n_vectors=3, width=64, n_lists=1, n_set_aside=1
        )
    assert [
        spark.table(name).count()
        for name in (tables.parsed, tables.chunked, tables.embedded)
    ] == [5, 3, 3]
    assert "content" not in spark.table(tables.parsed).columns
    assert collect_tuples(spark.table(tables.quarantine).select("path", "problem")) == [
        ("cut.pdf", "cut_pdf")
    ]

    questions = spark.createDataFrame(
        [(1, "Clean the lens how?"), (2, "Who won?"), (3, None)] * 2,
        "question_id int, question string",
    )
    answers = answer_from_index(
        spark, index_dir, questions, f"{database}.answers", k=2, embedder=embedder
    )
    expected = [
        (1, "Clean the lens with a dry cloth.", 2),
        (2, NO_ANSWER, 2),
        (3, NO_ANSWER, 0),
    ]
    assert (
        sorted(collect_tuples(answers.select("question_id", "answer", size("sources"))))
        == expected
    )
    with pytest.raises(ValueError, match="1024 wide, but the index's are 64"):
        answer_from_index(spark, index_dir, questions, f"{database}.answers")


def vowels(texts):
    if any("secret" in text for text in texts):
        raise RequestRefused("made up")
    return [[text.count(vowel) for vowel in "aeiou"] for text in texts]


def test_model_rejection_quarantines_only_the_affected_file(spark, database, tmp_path):
    def layout_parser(content):
        return None if b"unreadable" in content else first_line_layout(content)

    def cleaner(prompt):
        return None if "untidy" in prompt else rule_based_cleaner(prompt)

    contents = {
        "a": b"Title\nText",
        "b": b"unreadable",
        "c": b"untidy",
        "d": b"secret",
        "e": b"\x89PNG\r\n\x1a\n",
    }
    files = make_table_df(
        spark,
        "landing_files",
        [{"path": path, "content": content} for path, content in contents.items()],
    )
    tables = BuildTables.in_database(database)
    report = build_from_files(
        spark,
        files,
        tables,
        str(tmp_path),
        BuildConfig(embedder=vowels),
        layout_parser,
        cleaner,
    )
    assert report == IndexReport(
        n_chunks=3, n_vectors=2, width=5, n_lists=1, n_set_aside=3
    )
    index = VectorIndex.load(spark, str(tmp_path))
    assert dict(collect_tuples(index.entries.select("path", "chunk"))) == {
        "a": "## Title\n\nText",
        "e": "## Scanned page",
    }
    assert index.embedder == "vowels"
    assert sorted(
        collect_tuples(
            spark.table(tables.quarantine).select("path", "status", "problem")
        )
    ) == [
        ("b", "not_parsed", "the model gave no reply"),
        ("c", "not_cleaned", "the model gave no reply"),
        ("d", None, "refused by the embedder"),
    ]


def test_text_queries_require_matching_embedder_before_and_after_switch(
    spark, database, tmp_path
):
    def failing_embedder(texts):
        raise ConnectionError("stopped")

    def query_source_ids(embedder):
        answers = answer_from_index(
            spark, index_dir, ["iii"], f"{database}.answers", k=1, embedder=embedder
        )
        return collect_tuples(answers.select("sources.id"))

    texts = ["banana", "kiwi", "secret"]
    index_dir = str(tmp_path)
    quarantine = f"{database}.quarantine"
    rows = [
        {"id": n, "path": "p", "chunk": text, "embedding": [1.0 + n] * 1024}
        for n, text in enumerate(texts)
    ]
    build_from_vectors(
        spark, make_table_df(spark, "embedded_chunks", rows), index_dir, quarantine
    )
    with pytest.raises(Exception, match="stopped"):
        switch_embedder(spark, index_dir, failing_embedder, quarantine)
    with pytest.raises(EmbedderMismatchError, match="unknown embedder"):
        query_source_ids(None)

    assert switch_embedder(spark, index_dir, vowels, quarantine) == IndexReport(
        3, 2, 5, 1, 1
    )
    assert query_source_ids(vowels) == [([1],)]
    with pytest.raises(EmbedderMismatchError, match='"vowels"'):
        open_agent(spark, index_dir)


def test_detects_mismatch_between_unnamed_embedders_of_same_dimension(
    spark, landing, database, tmp_path
):
    def count_letters(letters, texts, noise=0.0):
        return [[text.count(letter) + noise for letter in letters] for text in texts]

    index_dir = str(tmp_path / "index")
    config = BuildConfig(embedder=partial(count_letters, "aeiou"))
    build_from_files(
        spark, landing, BuildTables.in_database(database), index_dir, config
    )
    open_agent(spark, index_dir, embedder=partial(count_letters, "aeiou", noise=1e-3))
    with pytest.raises(EmbedderMismatchError, match="other vectors"):
        open_agent(spark, index_dir, embedder=partial(count_letters, "lnrst"))
    with pytest.raises(EmbedderMismatchError, match="other vectors"):
        answer_from_index(
            spark,
            index_dir,
            ["pump"],
            f"{database}.answers",
            embedder=partial(count_letters, "uoiea"),
        )


def test_build_saves_page_images_and_rerun_does_not_ingest_them(
    spark, landing, database, tmp_path
):
    tables = BuildTables.in_database(database, "orc")
    for _ in range(2):
        report = build_from_files(
            spark, landing, tables, str(tmp_path / "index"), layout=illustrated_layout
        )
        assert (
            report.n_chunks,
            report.n_set_aside,
            spark.table(tables.parsed).count(),
        ) == (3, 2, 5)
    assert all(
        name.endswith(".orc")
        for table in (tables.parsed, tables.embedded)
        for name in spark.table(table).inputFiles()
    )
    parsed_by_path = dict(
        collect_tuples(spark.table(tables.parsed).select("path", "parsed_content"))
    )
    uris = [
        page["image_uri"]
        for page in json.loads(parsed_by_path["pump.pdf"])["document"]["pages"]
    ]
    texts = [b"Read this first.", b"", b"Drain the pump weekly. Wear gloves."]
    assert [read_image(spark, uri) for uri in uris] == [
        PNG_SIGNATURE + text for text in texts
    ]
    assert spark.read.parquet(f"{landing}/parsed_images").count() == 4


def test_malformed_json_is_quarantined(spark, database, tmp_path):
    contents = {
        "ok": '{"document": {"elements": [{"content": "text"}]}}',
        "cut": '{"docu',
        "null": None,
        "textless": "{}",
    }
    documents = make_table_df(
        spark,
        "parsed_docs",
        [{"path": path, "parsed_content": text} for path, text in contents.items()],
    )
    tables = BuildTables.in_database(database)
    documents.write.saveAsTable(tables.parsed)
    assert build_from_parsed(
        spark, tables.parsed, tables, str(tmp_path)
    ) == IndexReport(1, 1, 1024, 1, 2)
    assert sorted(collect_tuples(spark.table(tables.quarantine))) == [
        ("cut", "bad_json", '{"docu'),
        ("null", "missing", None),
    ]
    assert collect_tuples(
        VectorIndex.load(spark, str(tmp_path)).entries.select("path", "chunk")
    ) == [("ok", "text")]


def test_page_table_contains_only_pdfs(spark, landing, database):
    report = build_page_table(
        spark, landing, f"{database}.pages", f"{database}.quarantine"
    )
    assert report == PageTableReport(n_pages=6, n_chunks=4, width=1024, n_set_aside=1)
    chunk_ids = sorted(collect_tuples(spark.table(f"{database}.pages").select("id")))
    assert chunk_ids == [("chunk_id_1_0",)] * 2 + [("chunk_id_3_0",)] * 2


def test_answer_from_pages_breaks_ties_by_path_and_uses_plain_prompt(spark, landing):
    questions = spark.createDataFrame(
        [(1, "drain pump")], "question_id bigint, question string"
    )
    (row,) = collect_dicts(
        answer_from_pages(spark, landing, questions, k=2, chat=lambda prompt: prompt)
    )
    assert [(source["path"], source["id"]) for source in row["sources"]] == [
        ("copy of pump.pdf", "chunk_id_3_0"),
        ("pump.pdf", "chunk_id_3_0"),
    ]
    assert (
        "Context:\nSource 1\nDrain the pump weekly. Wear gloves.\n\nSource 2\n"
        in row["answer"]
    )


def test_extracted_sentence_must_match_at_least_half_of_question_tokens(spark):
    sources = [
        (7, "a", "Oil it. Set 1.5 bar.\xa0Pump seal first!\nvalve", 0.9),
        (8, "b", "Pump seal second. Pump seal valve.", 0.8),
    ]
    cases = {
        "pump seal": ("Pump seal first!", 7),
        "PUMP valve seal seal": ("Pump seal valve.", 8),
        "5 bar x y": ("Set 1.5 bar.", 7),
        "5 bar x y z": (NO_ANSWER, None),
        "?": (NO_ANSWER, None),
        None: (NO_ANSWER, None),
    }
    df = spark.createDataFrame(
        [(question, sources) for question in cases],
        f"question string, sources {SOURCES_SCHEMA}",
    )
    assert collect_tuples(answer(df).select("answer", "source_id")) == list(
        cases.values()
    )


def make_initial_documents(spark):
    texts = {
        "kept": "untouched",
        "edited": "old " * 900,
        "dropped": "soon gone",
        "tied": "stored",
        "resaved": "same",
    }
    return make_table_df(
        spark,
        "clean_docs",
        [
            {"path": p, "modification_time": at(5), "clean_markdown_text": t}
            for p, t in texts.items()
        ],
    )


CHANGES = [
    make_change(1, "edited", 9, "new"),
    make_change(2, "edited", 7, "overtaken"),
    make_change(3, "dropped", 9, deleted=True),
    make_change(4, "dropped", 8, "too late to return"),
    make_change(5, "tied", 5, "lower id"),
    make_change(6, "tied", 5, "higher id"),
    make_change(7, "kept", 4, "older than the stored text"),
    make_change(8, "unknown", 9, deleted=True),
    make_change(9, "fresh", 1, "first"),
    make_change(10, "resaved", 9, "same\n"),
]
EXPECTED_CURRENT_TEXTS = {
    "kept": "untouched",
    "edited": "new",
    "tied": "higher id",
    "fresh": "first",
    "resaved": "same",
}


@pytest.mark.parametrize(
    "batches",
    [[CHANGES, CHANGES], [CHANGES[::2], CHANGES[1::2]], [CHANGES[1::2], CHANGES[::2]]],
)
def test_merge_is_idempotent_and_order_independent(spark, tmp_path, batches):
    store = DocumentStore(spark, str(tmp_path))
    store.rebuild(make_initial_documents(spark))
    for batch in batches:
        store.save_anew()
        store.merge(make_table_df(spark, "doc_changes", batch))
    assert {
        row["path"]: row["clean_markdown_text"].strip()
        for row in collect_dicts(store.read())
    } == EXPECTED_CURRENT_TEXTS


def test_refresh_embeds_only_latest_changes(spark, tmp_path):
    def make_restricted_config(*allowed_texts):
        def builtin(texts):
            assert set(texts) <= {*allowed_texts, *PROBE_TEXTS}
            return HashingEmbedder()(texts)

        return BuildConfig(embedder=builtin)

    ChunkStore(spark, str(tmp_path)).rebuild(make_initial_documents(spark))
    store = ChunkStore(
        spark,
        str(tmp_path),
        make_restricted_config("new", "higher id", "first", "same"),
    )
    changes = make_table_df(spark, "doc_changes", CHANGES)
    assert sorted(collect_tuples(refresh_chunks(store, changes))) == [
        ("dropped", "removed", 1, 0),
        ("edited", "updated", 2, 1),
        ("fresh", "added", 0, 1),
        ("kept", "unchanged", 1, 1),
        ("resaved", "unchanged", 1, 1),
        ("tied", "updated", 1, 1),
        ("unknown", "unchanged", 0, 0),
    ]
    ChunkStore(spark, str(tmp_path), make_restricted_config()).merge(changes)
    with pytest.raises(EmbedderMismatchError):
        ChunkStore(spark, str(tmp_path), BuildConfig(embedder=vowels)).merge(changes)
    assert sorted(collect_tuples(store.read().select("path", "chunk"))) == sorted(
        EXPECTED_CURRENT_TEXTS.items()
    )


def test_sync_index_matches_current_chunks_and_writes_only_changes(
    spark, tmp_path, either_plan
):
    store = ChunkStore(spark, str(tmp_path / "store"), BuildConfig(vectors_per_list=2))
    index_dir = str(tmp_path / "index")
    store.rebuild(make_initial_documents(spark))
    initial_index = store.learn_index(index_dir)
    store.merge(make_table_df(spark, "doc_changes", CHANGES))
    n_initial, n_upserted, n_deleted_paths = 6, 3, 1
    for _ in range(2):
        synced_index = sync_index(store, index_dir)
        assert sorted(
            collect_tuples(synced_index.entries.select("path", "chunk"))
        ) == sorted(EXPECTED_CURRENT_TEXTS.items())
        n_written = spark.read.parquet(f"{synced_index.version.folder}/updates").count()
        assert (synced_index.n_saved, n_written) == (
            n_initial,
            n_upserted + n_deleted_paths,
        )
    assert sorted(collect_tuples(synced_index.centres)) == sorted(
        collect_tuples(initial_index.centres)
    )


def test_single_path_change_reads_one_bucket_and_no_index_entries(spark, tmp_path):
    store = ChunkStore(spark, str(tmp_path / "store"), BuildConfig(vectors_per_list=2))
    index_dir = str(tmp_path / "index")
    store.rebuild(make_initial_documents(spark), n_buckets=1000)
    store.merge(
        make_table_df(spark, "doc_changes", [make_change(1, "fresh", 9, "first")])
    )
    store.learn_index(index_dir)
    changes = make_table_df(spark, "doc_changes", [make_change(2, "edited", 9, "new")])
    scans = [
        line
        for line in get_executed_plan(store.rows_of(changes)).splitlines()
        if "FileScan" in line
    ]
    assert len(scans) == 3 and all(
        "(bucket#" in scan.split("PartitionFilters")[1] for scan in scans
    )

    (bucket,) = store.rows_of(changes).select("bucket").first()
    data_files = tmp_path.glob("**/attempt=*/*/*.parquet")
    unrelated_files = {
        file: file.read_bytes()
        for file in data_files
        if file.parent.name != f"bucket={bucket}"
    }
    assert unrelated_files
    for file in unrelated_files:
        file.write_bytes(b"made unreadable for the test")
    store.merge(changes)
    sync_index(store, index_dir, changes)
    for file, content in unrelated_files.items():
        file.write_bytes(content)
    entries = VectorIndex.load(spark, index_dir).entries.select(
        "path", "chunk_no", "chunk"
    )
    assert sorted(collect_tuples(entries)) == sorted(
        collect_tuples(store.read().select(entries.columns))
    )
    assert collect_tuples(entries.filter("path = 'edited'")) == [("edited", 0, "new")]


def test_empty_index_is_trained_on_first_changes(spark, tmp_path):
    store = ChunkStore(
        spark, str(tmp_path / "store"), BuildConfig(embedder=HashingEmbedder(8))
    )
    index_dir = str(tmp_path / "i")
    store.rebuild(make_table_df(spark, "clean_docs", []))
    store.learn_index(index_dir)
    store.merge(
        make_table_df(spark, "doc_changes", [make_change(1, "fresh", 1, "first")])
    )
    assert collect_tuples(
        sync_index(store, index_dir).entries.select("chunk", size("unit"))
    ) == [("first", 8)]
