from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.pretokens import (
    LETTERS,
    PUNCTUATION,
    PreTokenizer,
    load_tokenizer,
    resolve_tokenizer_path,
)
from shelfmark.llm.queries import TOKENIZER_FILENAME, document_token_counts
from shelfmark.llm.token_counts import count_tokens
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    sort_rows,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import table, collect_tuples

EDGE_CASE_FRAGMENTS = [
    *LETTERS,
    *PUNCTUATION,
    *" \n\t'09́  Σİ\x1c",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def tokenizer(request):
    return load_tokenizer(resolve_tokenizer_path(request.param))


def expected_counts(rows, name=TOKENIZER_FILENAME):
    encode = load_tokenizer(resolve_tokenizer_path(name)).encode
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode(text or "", add_special_tokens=False)),
        )
        for doc_id, text in rows
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.just(" ") | st.text(max_size=2)
        ).map("".join),
        min_size=1,
    )
)
def test_pretokenizer_ids_match_tokenizer(tokenizer, texts):
    ids, offsets = PreTokenizer(tokenizer).encode(pa.array(texts, pa.string()), {})
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_all_letter_and_punctuation_pairs_match_tokenizer(tokenizer):
    text = " ".join(
        f"x{letter}{punct} {letter} {punct}"
        for letter in LETTERS
        for punct in PUNCTUATION
    )
    ids, _ = PreTokenizer(tokenizer).encode(pa.array([text]), {})
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "max_common"),
    [(TOKENIZER_FILENAME, 0), (TOKENIZER_FILENAME, 300), ("byte_bpe_50k.json", 10**6)],
)
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, name, max_common
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 40_000), "a" * 3000, "1 2 3 42"]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "another"),
        (6, texts[6]),
        (6, "same id"),
    ]
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(name),
        max_common,
    )
    assert sort_rows(collect_tuples(counts_df)) == sort_rows(
        expected_counts(rows, name)
    )


def test_query_matches_tokenizer(spark, data_dir):
    expected = expected_counts(
        (row["doc_id"], row["text"]) for row in table(data_dir, "documents")
    )
    assert sort_rows(
        collect_tuples(document_token_counts(spark, data_dir))
    ) == sort_rows((*row, row[2] > 2048) for row in expected)


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILENAME)
    ).isEmpty()


def test_large_vocabulary_is_encoded_only_once(monkeypatch):
    # Generate distinct synthetic words.
    words = [
        "".join(letters) for letters in product("abcdefghijklmnopqrstuvwxy", repeat=4)
    ]
    encoder = PreTokenizer(load_tokenizer(resolve_tokenizer_path(TOKENIZER_FILENAME)))
    cache = {}
    initial_ids, _ = encoder.encode(pa.array([" ".join(words)]), cache)
    monkeypatch.setattr(
        encoder,
        "_tokenize",
        lambda pretoken: pytest.fail(f"{pretoken} was encoded again"),
    )
    cached_ids, offsets = encoder.encode(
        pa.array([" ".join(words[1000:]), " ".join(words[:1000])]), cache
    )
    assert np.array_equal(np.roll(cached_ids, -offsets[1]), initial_ids)
