"""Test that results are unaffected by input partitioning and by retries of partially completed tasks."""

import pytest
from pyspark import TaskContext

from shelfmark.llm.exact_dedup import DigestIndex, find_exact_duplicates
from shelfmark.llm.lexical_search import rank_documents
from shelfmark.llm.line_dedup import remove_repeated_lines
from shelfmark.llm.manifest import build_manifest, inclusion_proofs
from shelfmark.llm.mixing import schedule_blocks
from shelfmark.llm.near_dedup import find_near_copies
from shelfmark.llm.substring_dedup import remove_repeated_strings
from shelfmark.session import new_scratch_folder
from tests.llm.samples import sort_rows, documents, generate_prose
from tests.support import collect_tuples


def equal_first_lines(docs):
    index = DigestIndex.open(
        docs.sparkSession, new_scratch_folder(docs.sparkSession, "digest-index")
    )
    return find_exact_duplicates(
        docs.selectExpr("doc_id", "substring_index(text, '\\n', 1) AS text"), index
    )


def manifest_proofs(docs):
    return inclusion_proofs(build_manifest(docs))


def matches_among_themselves(docs):
    return rank_documents(docs, docs.withColumnRenamed("doc_id", "item_id"))


OPERATORS = [
    remove_repeated_lines,
    remove_repeated_strings,
    find_near_copies,
    schedule_blocks,
    equal_first_lines,
    manifest_proofs,
    matches_among_themselves,
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_task_retries_and_repartitioning_do_not_change_results(spark, operator):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[:1]
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("the machine went away")
            yield batch[1:]

    texts = [
        f"{generate_prose(seed % 7, 300)}\n{generate_prose(seed, 3)}"
        for seed in range(40)
    ]
    docs = documents(
        spark,
        [(doc_id, text, None, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)],
    )
    flaky_docs = docs.repartition(2).mapInArrow(fail_first_attempt, docs.schema)
    assert sort_rows(collect_tuples(operator(flaky_docs))) == sort_rows(
        collect_tuples(operator(docs))
    )
