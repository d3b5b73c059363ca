from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.mixing import (
    MixtureConfig,
    earliest_deadline_first,
    mix_documents,
    schedule_blocks,
)
from shelfmark.llm.queries import source_mix_schedule
from tests.llm.samples import sort_rows, documents, add_conflicting_columns
from tests.support import collect_dicts, table, collect_tuples

ROWS = [
    (number, "x" * (number % 37), None, "aaabbc"[number % 6]) for number in range(600)
]


def assert_fair(order, weights):
    block_counts = Counter()
    for n_slots, source in enumerate(order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - weight * n_slots) < 1
            for name, weight in weights.items()
        )


def assert_sqrt_weighted(order, sizes):
    """Assert that each source stays within one block of its square-root-weighted share of the slots left by exhausted sources."""
    block_counts = Counter()
    for n_slots, source in enumerate(order, 1):
        block_counts[source] += 1
        remaining_slots = n_slots
        remaining_weight = sum(size**0.5 for size in sizes.values())
        for name in sorted(sizes, key=sizes.get):
            target = min(
                sizes[name], remaining_slots * sizes[name] ** 0.5 / remaining_weight
            )
            assert abs(block_counts[name] - target) < 1
            remaining_slots = remaining_slots - target
            remaining_weight = remaining_weight - sizes[name] ** 0.5


def count_blocks_by_source(segments):
    return Counter(
        source
        for source, _ in {
            (row["source"], row["block"]) for row in segments if row["length"]
        }
    )


def get_sources_by_slot(segments):
    slots = {
        (row["slot"], row["source"], row["block"])
        for row in segments
        if row["slot"] is not None
    }
    assert sorted(slot for slot, *_ in slots) == list(range(len(slots)))
    return [source for _, source, _ in sorted(slots)]


def assert_contiguous_coverage(segments, lengths, block_chars):
    """Assert that the segments cover each text exactly and fill each source's blocks without gaps."""
    chars_by_doc = defaultdict(int)
    chars_by_source = defaultdict(int)
    for row in sorted(
        segments, key=lambda row: (row["block"], row["offset"], row["length"])
    ):
        assert row["start"] == chars_by_doc[row["doc_id"]]
        assert (
            row["block"] * block_chars + row["offset"] == chars_by_source[row["source"]]
        )
        assert row["offset"] + row["length"] <= block_chars
        assert row["slot"] is None or row["release"] <= row["slot"] < row["deadline"]
        chars_by_doc[row["doc_id"]] += row["length"]
        chars_by_source[row["source"]] += row["length"]
    assert chars_by_doc == lengths


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_earliest_deadline_first_keeps_lag_below_one_block(shares):
    slots = earliest_deadline_first(shares)
    order = [
        source
        for _, source in sorted(
            (slot, source)
            for source, source_slots in enumerate(slots)
            for slot in source_slots
        )
    ]
    assert [len(source_slots) for source_slots in slots] == shares
    assert_fair(
        order * 2,
        {source: Fraction(share, sum(shares)) for source, share in enumerate(shares)},
    )


def test_explicit_weights_apply_until_source_is_exhausted(spark):
    config = MixtureConfig({"a": 0.2, "b": 0.3, "c": 0.5, "absent": 4}, block_chars=50)
    segments = collect_dicts(schedule_blocks(documents(spark, ROWS), config))
    assert_contiguous_coverage(segments, {row[0]: len(row[1]) for row in ROWS}, 50)
    assert_fair(
        get_sources_by_slot(segments),
        {"a": Fraction(2, 10), "b": Fraction(3, 10), "c": Fraction(5, 10)},
    )
    assert {
        row["source"] for row in segments if row["slot"] is None and row["length"]
    } == {"a", "b"}


def test_query_downweights_large_sources_and_schedules_all_blocks(spark, data_dir):
    segments = collect_dicts(source_mix_schedule(spark, data_dir))
    assert_contiguous_coverage(
        segments,
        {row["doc_id"]: len(row["text"] or "") for row in table(data_dir, "documents")},
        8192,
    )
    order = get_sources_by_slot(segments)
    sizes = count_blocks_by_source(segments)
    assert Counter(order) == sizes
    assert_sqrt_weighted(order, sizes)
    weights = {row["source"]: row["weight"] for row in segments}
    order = order[: int(min(size / weights[source] for source, size in sizes.items()))]
    assert_fair(order, weights)
    (largest, _), *_, (smallest, _) = sizes.most_common()
    assert (
        order.count(largest) / sizes[largest] < order.count(smallest) / sizes[smallest]
    )


@pytest.mark.parametrize(
    "others",
    [[], [(-1, "tiny", None, "b"), (-2, "", None, "hollow"), (None, None, None, None)]],
)
def test_mixing_preserves_all_documents(spark, others):
    docs = documents(
        spark, [(doc_id, "x" * 8192, None, "a") for doc_id in range(20)] + others * 2
    )
    assert sort_rows(collect_tuples(mix_documents(docs))) == sort_rows(
        collect_tuples(docs)
    )


def test_budget_truncates_schedule(spark):
    segments = collect_dicts(
        schedule_blocks(
            documents(spark, ROWS), MixtureConfig(budget=0.8, block_chars=50)
        )
    )
    order = get_sources_by_slot(segments)
    sizes = count_blocks_by_source(segments)
    assert len(order) == pytest.approx(0.8 * sizes.total(), abs=1)
    assert_sqrt_weighted(order, sizes)


def test_schedule_depends_on_seed_but_not_partition_count(spark, settings):
    def collect_schedule(seed):
        return sort_rows(
            collect_tuples(
                schedule_blocks(
                    documents(spark, ROWS), MixtureConfig(block_chars=50, seed=seed)
                )
            )
        )

    baseline = collect_schedule(0)
    settings({"spark.sql.shuffle.partitions": "2"})
    assert baseline == collect_schedule(0) != collect_schedule(1)


def test_mixing_returns_whole_documents_in_schedule_order(spark):
    docs = add_conflicting_columns(documents(spark, [row for row in ROWS if row[1]]))
    config = MixtureConfig(block_chars=50)
    first_segments_df = (
        schedule_blocks(docs, config)
        .filter("start = 0 AND slot IS NOT NULL")
        .orderBy("slot", "offset")
    )
    rows_by_id = {row[0]: row for row in collect_tuples(docs)}
    assert collect_tuples(mix_documents(docs, config)) == [
        rows_by_id[row["doc_id"]] for row in collect_dicts(first_segments_df)
    ]


def test_edge_case_rows_and_tiny_source_do_not_truncate_schedule(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "hollow"),
        (None, "abc", None, None),
        (3, "y" * 100_000, None, "a"),
    ]
    rows += [(4, "twice", None, "b")] * 2
    segments = collect_dicts(
        schedule_blocks(
            documents(spark, rows), MixtureConfig(block_chars=100, budget=1)
        )
    )
    scheduled_chars = Counter()
    for row in segments:
        scheduled_chars[row["doc_id"]] += row["length"] * (row["slot"] is not None)
    assert dict(scheduled_chars) == {1: 0, 2: 0, None: 3, 3: 100_000, 4: 10}


def test_empty_input_and_invalid_weights(spark):
    assert schedule_blocks(documents(spark, [])).isEmpty()
    assert mix_documents(documents(spark, ROWS), MixtureConfig({"absent": 1})).isEmpty()
    with pytest.raises(ValueError):
        MixtureConfig({"a": -1})
