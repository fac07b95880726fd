"""Bin packing by bin completion (Korf, "A New Algorithm for Optimal Bin Packing", 2002).

Best fit decreasing provides the initial incumbent. A depth-first search then completes one bin at a time,
starting from the largest remaining item. It tries only undominated completions, fullest first, and prunes a
branch once its wasted capacity rules out a packing with fewer bins than the incumbent.
Sets of sizes and subset sums are stored as integer bitmasks.
"""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]

# About half a second of search.
MAX_STEPS = 400_000

# With thousands of bins, the search only ever backtracks over the last few. It is therefore rerun on small
# subsets that mix the emptiest bins with random others, each time with a fraction of the step budget.
_REPEATS = 60
_EMPTIEST, _OTHERS = 6, 40
_STEP_SHARE = 1 / 30


def pack_bins(
    sizes: Sequence[int], capacity: int, max_steps: int = MAX_STEPS
) -> list[Bin]:
    """Pack ``sizes``, each between 1 and ``capacity``, into bins.

    The packing is optimal unless the step budget is exhausted. In that case the best packing found is
    returned, which still contains every item and is never worse than best fit decreasing.
    """
    bins = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    bins = _SearchState(sizes, capacity, max_steps).fewer_than(len(bins)) or bins
    rng = random.Random(0)
    for _ in range(_REPEATS):
        if len(bins) > lower_bound:
            bins = _repack_subset(bins, capacity, int(max_steps * _STEP_SHARE), rng)
    return bins


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return [tuple(items) for items in bins]


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus unavoidable waste in bins with large items."""
    size_counts = Counter(sizes)
    waste = carryover = 0
    for residual in range(1, (capacity + 1) // 2):
        carryover += residual * (
            size_counts[residual] - size_counts[capacity - residual]
        )
        if carryover < 0:
            waste, carryover = waste - carryover, 0
    return -(-(sum(sizes) + waste) // capacity)


def _repack_subset(
    bins: list[Bin], capacity: int, max_steps: int, rng: random.Random
) -> list[Bin]:
    """Repack a sample of bins. Keep the result if it saves a bin or consolidates free space at least as well."""

    def packing_score(packing: list[Bin]) -> tuple[int, int]:
        return -len(packing), sum(sum(items) ** 2 for items in packing)

    bins = sorted(bins, key=sum)
    indices = range(len(bins))
    sampled = {
        *rng.choices(indices[: 3 * _EMPTIEST], k=_EMPTIEST),
        *rng.choices(indices, k=_OTHERS),
    }
    old = [bins[index] for index in sampled]
    new = _SearchState(
        [size for items in old for size in items], capacity, max_steps
    ).fewer_than(len(old) + 1)
    if not new or packing_score(new) < packing_score(old):
        return bins
    return [bins[index] for index in indices if index not in sampled] + new


class _SearchState:
    """Branch-and-bound search state: the unpacked items and the remaining step budget."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self._capacity = capacity
        self._total = sum(sizes)
        self._steps = max_steps
        self._lower_bound = bin_count_lower_bound(sizes, capacity)
        self._stock = [0] * (capacity + 1)
        self._in_stock = 0
        self._put_back(sizes)
        # Capacity that the remaining bins can waste while still improving on the incumbent.
        self._slack = 0

    def fewer_than(self, upper_bound: int) -> list[Bin]:
        """Return the best packing found with fewer than ``upper_bound`` bins, or an empty list if none is found."""
        self._slack = (upper_bound - 1) * self._capacity - self._total
        best: list[Bin] = []
        path: list[Bin] = []
        branches = [self._branch(())]
        while branches and self._steps > 0 and upper_bound > self._lower_bound:
            del path[len(branches) - 1 :]
            completed_bin = next(branches[-1], None)
            if completed_bin is None:
                branches.pop()
                continue
            path.append(completed_bin)
            if self._in_stock:
                branches.append(self._branch(completed_bin))
            else:
                self._slack -= (upper_bound - len(path)) * self._capacity
                best, upper_bound = list(path), len(path)
        return best

    def _branch(self, previous_bin: Bin) -> Iterator[Bin]:
        """Yield each undominated bin that contains the largest item and wastes no more than the slack.

        A yielded bin's items stay marked as packed until the generator resumes.
        """
        largest = self._in_stock.bit_length() - 1
        residual = self._capacity - largest
        self._take([largest])
        for completion in self._fillings(
            residual, previous_bin[1:] if previous_bin[:1] == (largest,) else None
        ):
            waste = residual - sum(completion)
            self._steps -= 1 + len(completion)
            self._take(completion)
            if waste <= self._slack and not self._is_dominated(completion, waste):
                self._slack -= waste
                yield (largest, *completion)
                self._slack += waste
            self._put_back(completion)
        self._put_back([largest])

    def _fillings(self, residual: int, last_used: Bin | None) -> Iterator[Bin]:
        """Yield completions that fit the ``residual`` capacity: ``last_used`` first, then by decreasing total size."""
        if self._stock[residual]:
            yield (residual,)
            return
        if last_used is not None and all(
            self._stock[size] >= n for size, n in Counter(last_used).items()
        ):
            yield last_used

        sizes = [
            size
            for size in range(1, min(residual + 1, self._in_stock.bit_length()))
            if self._stock[size]
        ]
        self._steps -= 1 + len(sizes)
        # reachable[i] is a bitmask of the subset sums reachable with the first i sizes.
        reachable = [1]
        capacity_mask = (2 << residual) - 1
        for size in sizes:
            sums = reachable[-1]
            for _ in range(self._stock[size]):
                if (next_sums := (sums | sums << size) & capacity_mask) == sums:
                    break
                sums = next_sums
            reachable.append(sums)

        target = residual
        while target >= max(0, residual - self._slack):
            yield from (
                subset
                for subset in self._subsets(target, sizes, len(sizes), reachable)
                if subset != last_used
            )
            target = (reachable[-1] & ((1 << target) - 1)).bit_length() - 1

    def _subsets(
        self, target: int, sizes: list[int], num_sizes: int, reachable: list[int]
    ) -> Iterator[Bin]:
        """Yield item subsets that sum to ``target`` using the first ``num_sizes`` sizes, largest items first."""
        if target == 0:
            yield ()
        for index in reversed(range(bisect_right(sizes, target, hi=num_sizes))):
            self._steps -= 1
            if self._steps <= 0 or not reachable[index + 1] >> target & 1:
                return
            size = sizes[index]
            for copies in range(min(self._stock[size], target // size), 0, -1):
                if reachable[index] >> (target - copies * size) & 1:
                    for rest in self._subsets(
                        target - copies * size, sizes, index, reachable
                    ):
                        yield (size,) * copies + rest

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked item could be added to the bin, or replace some items without adding waste."""
        sums, multi_item_sums = 1, 0
        for size in completion:
            multi_item_sums |= (sums - 1) << size
            sums |= sums << size
        larger_sizes = sums << 1 if waste else 0
        width = 1
        while width < waste:
            larger_sizes |= larger_sizes << min(width, waste - width)
            width *= 2
        return bool((multi_item_sums | larger_sizes) & self._in_stock)

    def _take(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._stock[size] -= 1
            if not self._stock[size]:
                self._in_stock ^= 1 << size

    def _put_back(self, sizes: Sequence[int]) -> None:
        for size in sizes:
            self._stock[size] += 1
            self._in_stock |= 1 << size
