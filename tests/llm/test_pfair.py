import random
from collections import Counter
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.mixing import MixtureConfig, schedule_blocks
from shelfmark.llm.pfair import PfairSchedule
from tests.llm import naive
from tests.llm.samples import sort_rows, documents
from tests.support import collect_tuples

SOURCES_STRATEGY = st.lists(
    st.tuples(st.integers(1, 5) | st.integers(1, 10**18), st.integers(1, 15)),
    min_size=1,
    max_size=7,
)


@settings(max_examples=200, deadline=None)
@given(SOURCES_STRATEGY)
def test_lag_stays_below_one_block_from_any_start_slot(sources):
    shares, sizes = map(list, zip(*sources))
    schedule = PfairSchedule(shares, sizes)
    block_counts = Counter()
    turns = list(schedule.turns())
    for slot, turn in enumerate(turns):
        assert (
            turn.release <= turn.slot == slot < turn.deadline
            and turn.block == block_counts[turn.number]
        )
        assert list(schedule.turns(slot)) == turns[slot:]
        block_counts[turn.number] += 1
        remaining_slots = Fraction(slot + 1)
        remaining_shares = sum(shares)
        for source in sorted(
            range(len(sizes)), key=lambda i: Fraction(sizes[i], shares[i])
        ):
            target = min(
                sizes[source], remaining_slots * shares[source] / remaining_shares
            )
            assert abs(block_counts[source] - target) < 1
            remaining_slots = remaining_slots - target
            remaining_shares = remaining_shares - shares[source]
    assert block_counts == dict(enumerate(sizes))


def test_long_schedule_does_not_drift_from_weights(spark):
    docs = documents(
        spark, [(0, "x" * 200_000, None, "large"), (1, "x" * 10, None, "rare")]
    )
    schedule_df = schedule_blocks(
        docs, MixtureConfig({"large": 199_999, "rare": 1}, block_chars=1)
    ).filter("slot < 200000")
    assert dict(collect_tuples(schedule_df.groupBy("source").count())) == {
        "large": 199_999,
        "rare": 1,
    }


def test_schedules_all_blocks_with_long_tail_of_small_sources(spark):
    rows = [
        (-1, "x" * 100_000, None, "large"),
        *((doc_id, "x", None, str(doc_id)) for doc_id in range(3000)),
    ]
    schedule_df = schedule_blocks(
        documents(spark, rows), MixtureConfig(budget=1, block_chars=1)
    )
    assert collect_tuples(
        schedule_df.selectExpr("count(*)", "count(DISTINCT slot)", "max(slot) + 1")
    ) == [(103_000,) * 3]


def test_schedule_is_independent_of_task_count(spark):
    docs = documents(
        spark, [(size, "x" * size, None, str(size)) for size in (1, 7, 30, 200)]
    )
    single_task_df, multi_task_df = (
        schedule_blocks(docs, MixtureConfig(block_chars=1, slots_per_task=n_slots))
        for n_slots in (1000, 37)
    )
    assert sort_rows(collect_tuples(single_task_df)) == sort_rows(
        collect_tuples(multi_task_df)
    )


def test_schedule_and_effective_weights_match_brute_force():
    rng = random.Random(0)
    for n_sources in [1, 2, 3, 7] * 25:
        shares, sizes = (
            [rng.randint(1, 12) for _ in range(n_sources)] for _ in range(2)
        )
        schedule = PfairSchedule(shares, sizes)
        actual = [
            (*turn, schedule.weight_at(turn.number, turn.release))
            for turn in schedule.turns()
        ]
        assert actual == list(naive.build_fair_schedule(shares, sizes))
