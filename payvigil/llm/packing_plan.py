"""Plan sequence packing from a histogram of piece lengths, whose size is independent of the corpus size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A combination of piece `lengths` that exactly fills a sequence, and the number of `sequences` that use it."""

    lengths: Counter[int]
    sequences: int

    @property
    def tier(self) -> int:
        return sum(self.lengths.elements())

    @property
    def attention_cost(self) -> int:
        return sum(length * length for length in self.lengths.elements())


class SlotAssignment(NamedTuple):
    """The placement of the pieces of one `length` with ranks in [`first_rank`, `end_rank`).

    Pieces are assigned round-robin to `sequences` sequences of `tier` tokens. `position` is the first piece's token
    offset within the tier's concatenated sequences. The tier's sequence ids start at `first_sequence`, and its step
    numbers at `first_step`.
    """

    length: int
    first_rank: int
    end_rank: int
    sequences: int
    position: int
    tier: int
    first_sequence: int
    first_step: int


def plan_slots(
    histogram: Mapping[int, int], tiers: Sequence[int], step_tokens: int
) -> list[SlotAssignment]:
    """Assign every piece a slot so that all sequences except the last are full. `tiers` must be in ascending order.

    Within a tier, sequences are sorted by attention cost, so those in the same step have similar compute time.
    """
    remaining = Counter(histogram)
    patterns = []
    for shorter_tier, tier in reversed(list(pairwise([0, *tiers]))):
        patterns += _pack_tier(remaining, tier, longer_than=shorter_tier)
    patterns += _pack_tier(remaining, tiers[-1], longer_than=0)
    patterns.sort(key=lambda pattern: -pattern.attention_cost)

    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    first_step = 0
    for tier in tiers:
        position = 0
        tier_patterns = [pattern for pattern in patterns if pattern.tier == tier]
        # Leftover pieces are concatenated in the longest tier and may cross sequence boundaries.
        for lengths, num_sequences in tier_patterns + [
            PackingPattern(+remaining, 1)
        ] * (tier == tiers[-1]):
            offset = 0
            for length, count in sorted(lengths.items(), reverse=True):
                rank_range = (
                    assigned_counts[length],
                    assigned_counts[length] + count * num_sequences,
                )
                slots.append(
                    SlotAssignment(
                        length,
                        *rank_range,
                        num_sequences,
                        position + offset,
                        tier,
                        first_sequence,
                        first_step,
                    )
                )
                assigned_counts[length], offset = rank_range[1], offset + count * length
            position += offset * num_sequences
        first_sequence += position // tier
        first_step += -(-position // step_tokens)
    return slots


def _pack_tier(
    remaining: Counter[int], tier: int, longer_than: int
) -> Iterator[PackingPattern]:
    """Yield patterns that exactly fill sequences of `tier` tokens, subtracting the pieces used from `remaining`.

    Each pattern starts with a piece whose length is in (`longer_than`, `tier`], longest first.
    """
    for length in range(tier, longer_than, -1):
        while remaining[length]:
            remaining[length] -= 1
            fill_lengths = _find_exact_fill(tier - length, remaining)
            remaining[length] += 1
            if fill_lengths is None:
                break
            lengths = Counter([length, *fill_lengths])
            num_sequences = min(
                remaining[piece_length] // count
                for piece_length, count in lengths.items()
            )
            remaining.subtract(
                {
                    piece_length: count * num_sequences
                    for piece_length, count in lengths.items()
                }
            )
            yield PackingPattern(lengths, num_sequences)


def _find_exact_fill(gap: int, remaining: Counter[int]) -> list[int] | None:
    """Return lengths from `remaining` that sum to `gap`, or None if there is no solution (bitset subset sum).

    Longer pieces are tried first, saving shorter ones for small gaps.
    """
    candidates = (
        length
        for length in range(gap, 0, -1)
        for _ in range(min(remaining.get(length, 0), gap // length))
    )
    reachable_sums, history = 1, []
    while not reachable_sums >> gap:
        length = next(candidates, None)
        if length is None:
            return None
        history.append((length, reachable_sums))
        reachable_sums |= (reachable_sums << length) & ((2 << gap) - 1)

    fill_lengths = []
    for length, previous_sums in reversed(history):
        if not previous_sums >> gap & 1:
            fill_lengths.append(length)
            gap -= length
    return fill_lengths
