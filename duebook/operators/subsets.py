"""Exact subset-sum solvers that determine whether zero, one or multiple subsets sum to a target."""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import product
from math import gcd
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AMBIGUOUS_COUNT = 2
# The bitmap needs one bit per sum up to the target. Larger targets are first reduced by recursive branching.
MAX_BITMAP_BITS = 1 << 28
# Targets up to this size share one bitmap. Larger ones are solved individually.
MAX_SHARED_BITMAP_BITS = 1 << 23

# (amount, item count) pairs with distinct positive amounts, in ascending order.
AmountCounts = Sequence[tuple[int, int]]


class SubsetSumResult(NamedTuple):
    """The number of matching subsets (`sets`, capped at `AMBIGUOUS_COUNT`) and, if unique, the subset's `amounts`.

    The counted subsets contain no amount below `floor`, and therefore none above `target - floor`
    other than the target itself.
    """

    sets: int
    amounts: list[int]
    floor: int = 0


def solve_subset_sums(
    amount_counts: AmountCounts, targets: Iterable[int]
) -> dict[int, SubsetSumResult]:
    """Solve multiple positive `targets` as `solve_subset_sum` would, mostly in one pass over the amounts.

    Amounts are processed in descending order so that an ambiguous result depends on as few of them as possible.
    """
    results = {}
    pending = 0
    max_shared = min(
        MAX_SHARED_BITMAP_BITS,
        sum(amount * count for amount, count in amount_counts) // 2,
    )
    for target in sorted(targets):
        if target > max_shared:
            results[target] = SubsetSumResult(*solve_subset_sum(amount_counts, target))
        else:
            pending |= 1 << target
    # Bit n is set in `reachable` if at least one subset sums to n, and in `ambiguous` if at least two do.
    reachable = 1
    ambiguous = 0
    mask = (1 << pending.bit_length()) - 1
    for amount, count in reversed(amount_counts):
        if not (max_count := max(pending.bit_length() - 1, 0) // amount):
            continue
        with_some = 0
        if count > 1:
            with_some, covered = reachable << amount & mask, 1
            while (step := min(covered, min(count - 1, max_count) - covered)) > 0:
                with_some = with_some | with_some << step * amount & mask
                covered = covered + step
        if count <= max_count:
            with_all = reachable << count * amount & mask
            ambiguous |= ambiguous << count * amount & mask | reachable & with_all
            reachable |= with_all
        if with_some:
            reachable = reachable | with_some
            ambiguous = ambiguous | with_some
        if resolved := ambiguous & pending:
            results |= dict.fromkeys(
                _iter_set_bits(resolved), SubsetSumResult(AMBIGUOUS_COUNT, [], amount)
            )
            pending ^= resolved
            mask = (1 << pending.bit_length()) - 1
            reachable = reachable & mask
            ambiguous = ambiguous & mask
    for target in _iter_set_bits(pending):
        results[target] = (
            SubsetSumResult(1, _reconstruct_unique_subset(amount_counts, target))
            if reachable >> target & 1
            else SubsetSumResult(0, [])
        )
    return results


def assign_unique_subsets(
    item_counts: dict[tuple[int, int], int],
    results: dict[int, dict[int, tuple[int, SubsetSumResult]]],
    max_gap: int,
) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Iteratively assign unique subsets to their targets until none remain, yielding (target id, item keys).

    item_counts: item count by (day, amount). A target can use items within `max_gap` days of its own day.
    results: (target id, result) by day and target. Modified in place so that only ambiguous targets remain.

    When unique subsets overlap, the smallest id has priority. Removing items never creates a new subset, so
    unique results are never recomputed, and ambiguous ones only when an item they depend on is removed.
    """
    available, candidates = defaultdict(list), {}
    for day, amount in sorted(item_counts):
        available[day].append(amount)

    def get_date_window(day: int) -> range:
        return range(day - max_gap, day + max_gap + 1)

    def is_available(day: int, amount: int) -> bool:
        return bisect_left(available[day], amount) < bisect_right(
            available[day], amount
        )

    def record_result(day: int, target: int, result: SubsetSumResult) -> None:
        target_id, _ = results[day].pop(target)
        if result.sets == AMBIGUOUS_COUNT:
            results[day][target] = target_id, result
        elif result.sets:
            candidates[target_id] = [
                key
                for key in product(get_date_window(day), result.amounts)
                if is_available(*key)
            ]

    def recompute_stale_results(day: int, removed: list[int]) -> None:
        stale_targets = [
            target
            for target, (_, (_, _, floor)) in results[day].items()
            if target in removed
            or (
                floor <= removed[-1]
                and removed[bisect_left(removed, floor)] <= target - floor
            )
        ]
        if not stale_targets:
            return
        # An amount too large to combine with any other can only match as a single-item subset.
        limit = max(stale_targets) - min(
            (available[other][0] for other in get_date_window(day) if available[other]),
            default=0,
        )
        amount_counts = defaultdict(int)
        singletons = [target for target in stale_targets if target > limit]
        for other in get_date_window(day):
            for amount in [
                *available[other][: bisect_right(available[other], limit)],
                *filter(partial(is_available, other), singletons),
            ]:
                amount_counts[amount] += item_counts[other, amount]
        for target, result in solve_subset_sums(
            sorted(amount_counts.items()), stale_targets
        ).items():
            record_result(day, target, result)

    for day, day_results in results.items():
        for target, (_, result) in list(day_results.items()):
            record_result(day, target, result)
    while candidates:
        reserved, assigned, removed_by_day = set(), set(), defaultdict(list)
        for target_id, keys in sorted(candidates.items()):
            if reserved.isdisjoint(keys):
                assigned.update(keys)
                yield target_id, keys
            reserved.update(keys)
        candidates = {
            target_id: keys
            for target_id, keys in candidates.items()
            if assigned.isdisjoint(keys)
        }
        for day, amount in assigned:
            available[day].remove(amount)
            for other in get_date_window(day):
                removed_by_day[other].append(amount)
        for day in removed_by_day.keys() & results.keys():
            recompute_stale_results(day, sorted(removed_by_day[day]))


def solve_subset_sum(amount_counts: AmountCounts, target: int) -> tuple[int, list[int]]:
    """Return the number of subsets that sum to `target` (capped at `AMBIGUOUS_COUNT`) and, if unique, the amounts.

    A unique subset contains every item with one of these amounts: otherwise, swapping two equal items
    would give a second subset.
    """
    num_subsets = count_subsets(amount_counts, target)
    amounts = []
    while num_subsets == 1 and target:
        # Binary search for the shortest prefix that can sum to the target; it ends with the subset's largest amount.
        low, high = 0, len(amount_counts)
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (low, mid)
                if count_subsets(amount_counts[:mid], target)
                else (mid, high)
            )
        *amount_counts, (amount, count) = amount_counts[:high]
        amounts.append(amount)
        target -= amount * count
    return num_subsets, amounts


def count_subsets(amount_counts: AmountCounts, target: int) -> int:
    """Count the subsets of items that sum to `target`, capped at `AMBIGUOUS_COUNT`."""
    total = sum(amount * count for amount, count in amount_counts if amount <= target)
    # Subsets map one-to-one to their complements, so solve for the smaller of the two sums.
    target = min(target, total - target)
    if target <= 0:
        return int(target == 0)
    amount_counts = [
        (amount, count) for amount, count in amount_counts if amount <= target
    ]
    if not amount_counts or target % (
        divisor := gcd(*(amount for amount, _ in amount_counts))
    ):
        return 0
    if target // divisor <= MAX_BITMAP_BITS:
        return _count_by_bitmap(
            [(amount // divisor, count) for amount, count in amount_counts],
            target // divisor,
        )
    *smaller, (amount, count) = amount_counts
    num_subsets = 0
    for num_used in range(min(count, target // amount) + 1):
        num_subsets += count_subsets(smaller, target - num_used * amount) * (
            AMBIGUOUS_COUNT if 0 < num_used < count else 1
        )
        if num_subsets >= AMBIGUOUS_COUNT:
            return AMBIGUOUS_COUNT
    return num_subsets


def _count_by_bitmap(amount_counts: AmountCounts, target: int) -> int:
    """Count matching subsets with bitmap dynamic programming, capped at `AMBIGUOUS_COUNT`.

    Bit n is set in `reachable` if at least one subset sums to `target - n`, and in `ambiguous` if at least two do.
    """
    reachable, ambiguous = 1 << target, 0
    for amount, count in amount_counts:
        # Using some but not all items of the same amount is always ambiguous.
        max_partial = min(count - 1, target // amount)
        covered = 1
        with_some = reachable >> amount if max_partial else 0
        while (step := min(covered, max_partial - covered)) > 0:
            with_some = with_some | with_some >> step * amount
            covered = covered + step
        with_all = reachable >> count * amount
        ambiguous |= ambiguous >> count * amount | with_some | reachable & with_all
        reachable |= with_some | with_all
        if ambiguous & 1:
            return AMBIGUOUS_COUNT
    return reachable & 1


def _reconstruct_unique_subset(amount_counts: AmountCounts, target: int) -> list[int]:
    """Return the amounts of the subset that sums to `target`, largest first. Exactly one such subset must exist."""
    amounts = []
    while target:
        remainders = 1 << target
        for amount, count in amount_counts:
            remainders |= remainders >> amount * count
            if remainders & 1:
                break
        amounts.append(amount)
        target -= amount * count
    return amounts


def _iter_set_bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        yield (highest := bitmap.bit_length() - 1)
        bitmap ^= 1 << highest
