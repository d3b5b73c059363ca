"""Tests for edge cases in layout JSON, HTML and cleaned markdown, using synthetic, deliberately malformed documents."""

import json

from shelfmark.operators import cleaning, parsed, web
from shelfmark.plans.screening import screen_markdown, screen_parsed
from tests.support import collect_dicts, make_table_df, collect_tuples

EDGE_CASE_ELEMENTS = [
    {"type": "text", "content": "late page", "page_id": 10},
    {"type": "title", "content": "\xa0Head ", "page_id": 2},
    {"type": 7, "content": "no page", "page_id": "2"},
    "not an object",
    None,
    {"type": "Title", "content": 5, "page_id": 2.0},
    {"type": "section_header", "content": "Part", "page_id": 2},
    {"type": "text", "content": " \n", "page_id": -1},
]
EDGE_CASE_PAGES = [
    {"id": "2", "image_uri": "wrong"},
    None,
    {"id": 2, "image_uri": "first"},
    {"id": 2, "image_uri": "second"},
]


def layout(pages, elements, **extra_fields):
    return json.dumps(
        {"document": {"pages": pages, "elements": elements}, **extra_fields}
    )


def documents(spark, content_by_path):
    return make_table_df(
        spark,
        "parsed_docs",
        [
            {"path": path, "parsed_content": text}
            for path, text in content_by_path.items()
        ],
    )


def test_screen_parsed_assigns_status_and_quarantines_invalid_documents(
    spark, database
):
    pages, elements = [{"id": 0}], [{"page_id": 0}]
    content_by_path = {
        "missing": None,
        "bad_json": "[1]",
        "no_document": '{"document": [], "Document": {}}',
        "parser_error": layout(pages, elements, error_status=[None, 1]),
        "no_pages": layout({"id": 0}, elements),
        "no_elements": layout(pages, []),
        "stray_elements": layout([{}], [{}]),
        "ok": layout(pages, elements, error_status="text"),
    }
    status_df = screen_parsed(
        spark,
        documents(spark, content_by_path),
        f"{database}.ok",
        f"{database}.quarantine",
    )
    expected_error_counts = {"missing": None, "bad_json": None, "parser_error": 2}
    assert collect_tuples(status_df.select("path", "status", "n_errors")) == [
        (path, path, expected_error_counts.get(path, 0)) for path in content_by_path
    ]
    assert collect_tuples(spark.table(f"{database}.ok").select("path")) == [("ok",)]
    del content_by_path["ok"]
    assert (
        dict(
            collect_tuples(
                spark.table(f"{database}.quarantine").select("path", "parsed_content")
            )
        )
        == content_by_path
    )


def test_flatten_elements_treats_mistyped_fields_as_missing(spark):
    elements_df = parsed.flatten_elements(
        documents(spark, {"a": layout(EDGE_CASE_PAGES, EDGE_CASE_ELEMENTS)})
    ).drop("path")
    assert collect_tuples(elements_df) == [
        (0, "text", "late page", 11, None),
        (1, "title", "\xa0Head ", 3, "first"),
        (2, "unknown", "no page", None, None),
        (3, "unknown", None, None, None),
        (4, "unknown", None, None, None),
        (5, "Title", None, None, None),
        (6, "section_header", "Part", 3, "first"),
        (7, "text", " \n", 0, None),
    ]


def test_summarize_layouts_counts_types_in_code_point_order(spark):
    content_by_path = {
        "a": layout(EDGE_CASE_PAGES, EDGE_CASE_ELEMENTS),
        "b": "{}",
        "c": "{",
    }
    expected_type_counts = [
        {"type": element_type, "n": count}
        for element_type, count in [
            ("Title", 1),
            ("section_header", 1),
            ("text", 2),
            ("title", 1),
            ("unknown", 3),
        ]
    ]
    assert collect_tuples(
        parsed.summarize_layouts(documents(spark, content_by_path)).drop("path")
    ) == [
        ("a", 4, 8, expected_type_counts),
        ("b", 0, 0, []),
        ("c", None, None, None),
    ]


def test_with_markdown_sorts_pages_numerically_and_preserves_element_order(spark):
    markdown_df = parsed.with_markdown(
        documents(spark, {"a": layout([], EDGE_CASE_ELEMENTS), "b": "{}", "c": "{"})
    ).select("markdown")
    assert collect_tuples(markdown_df) == [
        ("no page\n== page ==\n# Head\n\n## Part\n== page ==\nlate page",),
        ("",),
        (None,),
    ]


def test_render_first_document_returns_placeholder_when_no_document_has_text(spark):
    assert collect_tuples(
        parsed.render_first_document(documents(spark, {"b": "{}", "c": None}))
    ) == [(None, None, parsed.NO_DOCUMENTS_MESSAGE)]


def test_explode_elements_handles_malformed_html(spark):
    expected_by_html = {
        "<P class='a>b' title=\"<li>\">one<b>two</B><BR/>three</p>dropped": [
            ("text", "onetwo three")
        ],
        "<script>x='<p>no'</script><!-- <p>no --><p>a<style>p{}</style>b<!-- open": [
            ("text", "ab")
        ],
        "<h2>open<li>next</h2>more": [("section_header", "open"), ("text", "nextmore")],
        "<table><tr><td>a</td><th>b<caption>c</caption>d</table>": [
            ("table", "a b"),
            ("caption", "c"),
        ],
        "<p>&amp;lt;p&gt; &#x41;&nbsp;\n &copy;</p><p>&nbsp;</p><p>1 < 2 <> 3": [
            ("text", "&lt;p> A ©"),
            ("text", "1 < 2 <> 3"),
        ],
        "<pre>no</pre><link><path>no<title>yes</title>": [("title", "yes")],
        f"<p>long<a {'x=1 ' * 50_000}>tag": [("text", "longtag")],
        "": [],
        None: [],
    }
    elements_df = web.explode_elements(
        spark.createDataFrame(
            list(enumerate(expected_by_html)), "page_id int, html string"
        )
    )
    expected = [
        (page_id, position, *element)
        for page_id, elements in enumerate(expected_by_html.values())
        for position, element in enumerate(elements)
    ]
    assert sorted(collect_tuples(elements_df)) == expected


def test_invalid_markdown_is_flagged_and_written_to_retry_table(spark, database):
    markdown_by_path = {
        "missing": None,
        "blank": "== page ==\xa0== page ==",
        "json": " {```",
        "code_block": "a ```",
        "ok": "== page == page ==",
    }
    clean_docs_df = make_table_df(
        spark,
        "clean_docs",
        [
            {"path": path, "clean_markdown_text": text}
            for path, text in markdown_by_path.items()
        ],
    )
    assert [
        (row["status"], row["n_markers"])
        for row in collect_dicts(cleaning.check_markdown(clean_docs_df))
    ] == list(zip(markdown_by_path, [None, 2, 0, 0, 1]))
    screen_markdown(spark, clean_docs_df, f"{database}.retry")
    assert {
        row["path"] for row in collect_dicts(spark.table(f"{database}.retry"))
    } == set(markdown_by_path) - {"ok"}
