"""Explicit schemas for the input tables. Schemas are never inferred, so empty inputs keep their types."""

ITEM_FIELDS = ("type", "role", "content", "name", "call_id", "arguments", "output")

# One item in an agent's history: a message, a function call or a function call output.
ITEM_SCHEMA = "struct<" + ",".join(f"{field}:string" for field in ITEM_FIELDS) + ">"

# The chunks retrieved for one question, ordered by descending score.
SOURCES_SCHEMA = "array<struct<id:bigint,path:string,chunk:string,score:double>>"

TABLE_SCHEMAS = {
    "landing_files": "path string, modification_time timestamp, length bigint, content binary",
    "parsed_docs": "path string, modification_time timestamp, length bigint, parsed_content string",
    "clean_docs": "path string, modification_time timestamp, clean_markdown_text string",
    "doc_changes": (
        "change_id bigint, path string, deleted boolean, modification_time timestamp, "
        "logged_at timestamp, clean_markdown_text string"
    ),
    "embedded_chunks": "id bigint, path string, chunk string, embedding array<float>",
    "list_centres": "list_id bigint, centre array<float>",
    "questions": "question_id bigint, question string, folder string, k int, threshold double, embedding array<float>",
    "search_log": (
        "search_id bigint, asked_at timestamp, logged_at timestamp, question string, k int, "
        "threshold double, embedding array<float>"
    ),
    "relevance_labels": "label_id bigint, question_id bigint, chunk_id bigint, grade int, labelled_at timestamp",
    "agent_requests": (
        f"request_id bigint, received_at timestamp, input array<{ITEM_SCHEMA}>, custom_inputs map<string,string>, "
        "context struct<conversation_id:string,user_id:string>"
    ),
    "agent_events": (
        "event_id bigint, request_id bigint, caller string, seq int, emitted_at timestamp, "
        f"logged_at timestamp, event_type string, delta string, item {ITEM_SCHEMA}"
    ),
    "eval_cases": (
        "case_id bigint, inputs struct<input:array<struct<role:string,content:string>>>, "
        "expected_response string, past_response string, past_context array<string>, "
        "is_relevant boolean, is_safe boolean"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
