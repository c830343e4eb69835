"""Minimum bin slack packing (Gupta and Ho, 1999), applied to a histogram of piece lengths.

Each packing pattern is repeated while enough pieces remain, so runtime and plan size depend on
the window capacity and are nearly independent of the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Slot(NamedTuple):
    """Placement of the pieces with original length ``origin`` and indices in ``[first, end)``.

    Each piece contributes ``length`` token ids after skipping the first ``skip``. Pieces are
    numbered from ``turn`` and packed contiguously, ``uses`` per window, starting at position
    ``offset`` in each window. ``sequence`` is the index of the pattern's first window.
    """

    origin: int
    first: int
    end: int
    skip: int
    length: int
    turn: int
    uses: int
    sequence: int
    offset: int


class _PieceRange(NamedTuple):
    origin: int
    first: int
    end: int
    skip: int


def plan_windows(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[Slot]:
    """Assign all pieces to windows, given the piece count for each length up to ``capacity``.

    If the best packing leaves more than ``max_slack`` unused, another piece is split to fill the
    gap. Only the last window can therefore exceed ``max_slack``.
    """
    pending = +Counter(counts)
    pool = defaultdict(
        list,
        {length: [_PieceRange(length, 0, pending[length], 0)] for length in pending},
    )
    slots, sequence = [], 0
    while pending:
        packing = find_best_packing(pending, capacity)
        parts = [
            (length, length, count)
            for length, count in sorted(packing.items(), reverse=True)
        ]
        slack = capacity - sum(length * count for length, count in packing.items())
        if slack > max_slack and (unused := pending - packing):
            parts.append((max(unused), slack, 1))
            packing[max(unused)] += 1
        repeats = min(pending[length] // count for length, count in packing.items())
        offset = 0
        for length, packed_length, count in parts:
            for start_index, run in _take_pieces(pool[length], count * repeats):
                slots.append(
                    Slot(*run, packed_length, start_index, count, sequence, offset)
                )
                if packed_length < length:
                    pool[length - packed_length].append(
                        run._replace(skip=run.skip + packed_length)
                    )
                    pending[length - packed_length] += run.end - run.first
            pending[length] -= count * repeats
            if not pending[length]:
                del pending[length]
            offset += packed_length * count
        sequence += repeats
    return slots


def find_best_packing(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths that includes the longest piece and best fills ``capacity``.

    Solves subset sum with a bitset, where bit ``s`` is set if sum ``s`` is reachable. Long pieces
    are tried first and the search stops at an exact fit, saving short pieces for later gaps.
    """
    longest = max(counts)
    target = capacity - longest
    reachable = 1
    target_mask = (2 << target) - 1
    steps = []
    for length in sorted(
        (length for length in counts if length <= target), reverse=True
    ):
        # Binary decomposition: groups of 1, 2, 4, ... pieces can sum to any usable count.
        usable = min(counts[length] - (length == longest), target // length)
        group_size = 1
        while usable:
            group_size = min(group_size, usable)
            steps.append((length, group_size, reachable))
            reachable = (reachable | reachable << length * group_size) & target_mask
            usable = usable - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break
    packing = Counter([longest])
    total = reachable.bit_length() - 1
    for length, group_size, reachable_before in reversed(steps):
        if not reachable_before >> total & 1:
            packing[length] += group_size
            total -= length * group_size
    return packing


def _take_pieces(
    runs: list[_PieceRange], count: int
) -> Iterator[tuple[int, _PieceRange]]:
    """Remove ``count`` pieces from ``runs``, yielding (pieces already taken, range) pairs."""
    taken = 0
    while taken < count:
        run = runs.pop()
        end = min(run.end, run.first + count - taken)
        if end < run.end:
            runs.append(run._replace(first=end))
        yield taken, run._replace(end=end)
        taken += end - run.first
