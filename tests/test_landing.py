"""Tests for landing folder ingestion, file type detection and page text extraction."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.operators import landing
from shelfmark.plans.screening import screen_files
from shelfmark.sources.files import list_files, list_empty_and_hidden_files, read_files
from shelfmark.sources.pdf import UnreadablePdf, page_texts
from tests import pdfs
from tests.support import collect_dicts, get_executed_plan, collect_tuples

# Synthetic files; some are intentionally corrupt.
FILES = {
    "guide.txt": pdfs.build_from_page_texts("one", "", " three "),
    "sub folder/notes (2) 100%+[x].MD": "﻿a\r\nb\f\f﻿c\xa0".encode(),
    "sub folder/deep/empty 1+1%.pdf": b"",
    "cut.pdf": pdfs.build_from_page_texts("lost")[:-20],
    "rotten.pdf": pdfs.build_from_page_texts("lost").replace(b"4 0 obj", b"9 9 xxx"),
    "_index.md": b"listed",
    "_old/.b.txt": b"too",
    "latin": "é".encode("latin-1"),
    "wide.txt": "a".encode("utf-16-le"),
}


@pytest.fixture
def folder(tmp_path):
    for path, content in FILES.items():
        (tmp_path / "land [ing]" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "land [ing]" / path).write_bytes(content)
    return str(tmp_path / "land [ing]")


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize(
    ("content", "text"),
    [
        (rb"(a\(b\) \\ \260C \200\n) Tj", "a(b) \\ °C €\n"),
        (b"(one (two (three)) %four) Tj", "one (two (three)) %four"),
        (b"(joined \\\nline) Tj % (comment) Tj\n", "joined line"),
        (b"(a) Tj T* T* (b) Tj (c) ' 1 2 (d) \"", "a\n\nb\nc\nd"),
        (b"(a) Tj 5 0 Td (b) Tj 0 -9.5 TD [(c) -20 <64 7>] TJ", "ab\ncdp"),
        (b"(endstream endobj T*) Tj", "endstream endobj T*"),
        (b"BI /W 1 ID (\xff EI (after) Tj", "after"),
        (b"0 g 1 1 2 2 re f", ""),
    ],
)
def test_text_operators(content, text, compress):
    assert page_texts(
        pdfs.build_from_content_streams(
            b"BT /F1 8 Tf %s ET" % content, compress=compress
        )
    ) == [text]


def test_text_is_decoded_with_font_encoding():
    font = pdfs.FONT.replace(b"WinAnsi", b"MacRoman")
    assert page_texts(
        pdfs.build_from_content_streams(b"/F1 8 Tf (\x8e) Tj", font=font)
    ) == ["é"]


def test_nested_page_trees_and_multiple_content_streams():
    objects = [
        b"<< /Pages 2 0 R >>",
        b"<< /Kids [3 0 R 5 0 R] >>",
        b"<< /Kids [4 0 R] >>",
        b"<< /Contents [6 0 R 7 0 R] >>",
        b"<< /Type /Page >>",
        pdfs.stream(b"(a) Tj"),
        pdfs.stream(b"(b) Tj", compress=True),
    ]
    assert page_texts(pdfs.assemble_pdf(objects)) == ["ab", ""]


@pytest.mark.parametrize(
    ("data", "reason"),
    [
        (pdfs.assemble_pdf([b"<< /Pages 2 0 R >>", b"<< /Kids [2 0 R] >>"]), "loops"),
        (pdfs.build_from_content_streams(b"(never closed"), "never closed"),
        (
            pdfs.build_from_content_streams(b"(a) Tj", compress=True).replace(
                b"x\x9c", b"??"
            ),
            "damaged",
        ),
        (
            pdfs.build_from_content_streams(b"(a) Tj", trailer=b"/Encrypt 3 0 R "),
            "encrypted",
        ),
        (
            pdfs.build_from_content_streams(
                b"/F1 8 Tf (a) Tj", font=b"<< /Encoding /Identity-H >>"
            ),
            "own encoding",
        ),
    ],
)
def test_unreadable_pdf_raises_with_reason(data, reason):
    with pytest.raises(UnreadablePdf, match=reason):
        page_texts(data)


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.integers(0, 800),
    st.integers(0, 12),
    st.binary(max_size=4) | st.sampled_from([b"]", b">>", b"<<", b"(", b"1 0 R"]),
)
def test_corrupt_bytes_raise_only_unreadable_pdf_error(start, length, patch):
    data = pdfs.build_from_page_texts("one", "two")
    try:
        assert all(
            isinstance(page, str)
            for page in page_texts(data[:start] + patch + data[start + length :])
        )
    except UnreadablePdf:
        pass


def test_listing_includes_subfolders_hidden_and_empty_files_and_reads_no_content(
    spark, folder
):
    listing = landing.describe_paths(list_files(spark, folder))
    rows = {row["path"]: row for row in collect_dicts(listing)}
    assert {path: row["length"] for path, row in rows.items()} == {
        path: len(content) for path, content in FILES.items()
    }
    assert all(row["modification_time"] for row in rows.values())
    assert list(rows["sub folder/notes (2) 100%+[x].MD"].values())[1:4] == [
        "sub folder",
        "notes (2) 100%+[x].MD",
        "md",
    ]
    assert list(rows["latin"].values())[1:4] == ["", "latin", None]
    assert "content" not in get_executed_plan(
        listing
    ) and "FileScan binaryFile" in get_executed_plan(listing)


def test_only_hidden_and_empty_files_bypass_binary_file_source(spark, folder, tmp_path):
    (tmp_path / "land [ing]/_a=b.txt").write_text("Spark would read this one too.")
    expected_paths = [
        "_a=b.txt",
        "_index.md",
        "_old/.b.txt",
        "sub folder/deep/empty 1+1%.pdf",
    ]
    assert (
        sorted(
            row[0] for row in collect_tuples(list_empty_and_hidden_files(spark, folder))
        )
        == expected_paths
    )
    assert read_files(spark, folder).count() == len(FILES) + 1


def test_parse_files_detects_type_from_content_and_isolates_failures(spark, folder):
    parsed = {
        row["path"]: row
        for row in collect_dicts(landing.parse_files(read_files(spark, folder)))
    }
    assert {
        path: (row["kind"], row["pages"], bool(row["problem"]))
        for path, row in parsed.items()
    } == {
        "guide.txt": ("pdf", ["one", "", "three"], False),
        "sub folder/notes (2) 100%+[x].MD": ("text", ["a\r\nb", "", "﻿c"], False),
        "sub folder/deep/empty 1+1%.pdf": ("empty", [], True),
        "cut.pdf": ("cut_pdf", [], True),
        "rotten.pdf": ("pdf", [], True),
        "_index.md": ("text", ["listed"], False),
        "_old/.b.txt": ("text", ["too"], False),
        "latin": ("unsupported", [], True),
        "wide.txt": ("unsupported", [], True),
    }


def test_parse_pdfs_accepts_custom_reader(spark, folder):
    parsed = landing.parse_pdfs(
        read_files(spark, folder), lambda content: [content[:4].decode()]
    )
    assert sorted(collect_tuples(landing.file_pages(parsed))) == [
        ("guide.txt", 1, "%PDF"),
        ("rotten.pdf", 1, "%PDF"),
    ]


def test_screen_files_writes_readable_and_quarantine_tables_without_content(
    spark, folder, database
):
    screen_files(spark, folder, f"{database}.readable", f"{database}.quarantine")
    assert (
        sorted(collect_tuples(spark.table(f"{database}.readable").select("kind")))
        == [("pdf",)] * 2 + [("text",)] * 3
    )
    assert spark.table(f"{database}.quarantine").count() == 4
    assert "content" not in spark.table(f"{database}.readable").columns
