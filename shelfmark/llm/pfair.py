"""Proportionate-fair (Pfair) block scheduling in exact arithmetic, resumable from any slot.

In the ideal fluid schedule, all sources are served simultaneously in proportion to their weights, and an
exhausted source's share is redistributed to the others. A block is released in the slot where the fluid
schedule starts it, and its deadline is when the fluid schedule finishes it. Each slot is assigned to the
released block with the earliest deadline. After any number of slots, every source is then less than one
block from its ideal allocation (Baruah et al., 1996).
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction
from math import ceil, floor
from typing import NamedTuple


class Turn(NamedTuple):
    number: int
    block: int
    release: int
    deadline: int
    slot: int


class _Phase(NamedTuple):
    """An interval of the fluid schedule that ends when the source with this ``size`` and ``share`` is exhausted.

    ``spent`` is the block count of previously exhausted sources, and ``flowing`` is the total active share.
    """

    size: int
    share: int
    spent: int
    flowing: int


class PfairSchedule:
    """Pfair ordering of blocks from sources identified by index, with positive integer ``shares`` and ``sizes``."""

    def __init__(self, shares: list[int], sizes: list[int]):
        self.shares, self.sizes = shares, sizes
        self.phases: list[_Phase] = []
        exhausted_blocks, active_shares = 0, sum(shares)
        for size, share in sorted(
            zip(sizes, shares), key=lambda source: Fraction(*source)
        ):
            self.phases.append(_Phase(size, share, exhausted_blocks, active_shares))
            exhausted_blocks = exhausted_blocks + size
            active_shares = active_shares - share

    def turns(self, first_slot: int = 0) -> Iterator[Turn]:
        """Yield the slot assignments from ``first_slot`` onwards. Deadline ties go to the lowest source index.

        Blocks due by ``first_slot`` take priority over all others, and their relative order does not affect later
        slots. It is therefore enough to replay the schedule from the earliest release of a block not yet due.
        """
        first_not_due = enumerate(map(floor, self._flowed(first_slot)))
        releases = (
            self._reached(source_id, block)[0]
            for source_id, block in first_not_due
            if block < self.sizes[source_id]
        )
        n_scheduled = list(map(ceil, self._flowed(min(releases, default=first_slot))))
        release_queue = sorted(
            (self._reached(source_id, block)[0], source_id)
            for source_id, block in enumerate(n_scheduled)
            if block < self.sizes[source_id]
        )
        ready_queue: list[tuple[int, int, int, int]] = []
        for slot in range(sum(n_scheduled), sum(self.sizes)):
            while release_queue and release_queue[0][0] <= slot:
                release, source_id = heapq.heappop(release_queue)
                next_release, deadline = self._reached(
                    source_id, n_scheduled[source_id] + 1
                )
                heapq.heappush(
                    ready_queue, (deadline, source_id, release, next_release)
                )
            deadline, source_id, release, next_release = heapq.heappop(ready_queue)
            if slot >= first_slot:
                yield Turn(source_id, n_scheduled[source_id], release, deadline, slot)
            n_scheduled[source_id] += 1
            if n_scheduled[source_id] < self.sizes[source_id]:
                heapq.heappush(release_queue, (next_release, source_id))

    def weight_at(self, source_id: int, slot: int) -> float:
        """Return a source's normalized weight at the start of ``slot``, assuming it is not yet exhausted."""

        def ends_after_slot(phase: _Phase) -> bool:
            return phase.size * phase.flowing > (slot - phase.spent) * phase.share

        return (
            self.shares[source_id]
            / self.phases[bisect_left(self.phases, True, key=ends_after_slot)].flowing
        )

    def _reached(self, source_id: int, block: int) -> tuple[int, int]:
        """Return the floor and ceiling of the time, in slots, at which the fluid schedule starts a block."""
        share = self.shares[source_id]
        phase = self.phases[
            bisect_left(
                self.phases, True, key=lambda p: p.size * share >= block * p.share
            )
        ]
        quotient, remainder = divmod(block * phase.flowing, share)
        return phase.spent + quotient, phase.spent + quotient + bool(remainder)

    def _flowed(self, n_slots: int) -> list[Fraction | int]:
        """Return each source's ideal allocation, in blocks, after ``n_slots`` slots."""
        blocks_per_share = max(
            (Fraction(n_slots - phase.spent, phase.flowing) for phase in self.phases),
            default=0,
        )
        return [
            min(size, share * blocks_per_share)
            for size, share in zip(self.sizes, self.shares)
        ]
