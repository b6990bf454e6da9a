"""Quota allocation for source mixing: per-source targets, min-cost flow to meet them, and whole-document selection."""

from collections import Counter, defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

Source = Hashable
Pattern = tuple[Source, ...]

# The cost of repeating a pattern is convex and piecewise linear, with this many segments per pass over its tokens.
PIECES_PER_PASS = 8
_MAX_SWAP_CANDIDATES = 64


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    max_repeats: int,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_repeats`` times its size and redistributing the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(positive_weights.values())
    # Process sources in the order they reach their cap, so later allocations already include their excess.
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            total * positive_weights[source] / remaining_weight,
            Fraction(max_repeats * sizes[source]),
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def min_cost_flow(
    token_counts: Mapping[Pattern, int], quotas: Mapping[Source, int], max_repeats: int
) -> dict[Source, Counter[Pattern]]:
    """Return the tokens allocated to each source from each pattern (the documents belonging to exactly those sources).

    Computes a min-cost max-flow to the quotas, where a token's cost rises with the utilisation of its pattern.
    Uses successive shortest paths: only the edges into the patterns have a cost, so a shortest path is any
    residual path from the cheapest edge that still has one.
    """
    flow: dict[Source, Counter[Pattern]] = defaultdict(Counter)
    remaining_quotas = dict(quotas)
    used = Counter()
    exhausted = set()
    for cost in range(1, max_repeats * PIECES_PER_PASS + 1):
        for pattern, size in token_counts.items():
            capacity = size * cost // PIECES_PER_PASS
            while used[pattern] < capacity and (
                path := _find_augmenting_path(
                    pattern, flow, remaining_quotas, exhausted
                )
            ):
                end_source = path[0][2]
                residuals = (
                    flow[old_source][step_pattern]
                    for step_pattern, old_source, _ in path[:-1]
                )
                amount = min(
                    capacity - used[pattern], remaining_quotas[end_source], *residuals
                )
                for step_pattern, old_source, _ in path[:-1]:
                    flow[old_source][step_pattern] -= amount
                for step_pattern, _, new_source in path:
                    flow[new_source][step_pattern] += amount
                used[pattern] += amount
                remaining_quotas[end_source] -= amount
    return {source: +flow[source] for source in quotas}


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Counter[Pattern]],
    remaining_quotas: Mapping[Source, int],
    exhausted: set[Source],
) -> list[tuple[Pattern, Source, Source]]:
    """Return (pattern, old source, new source) steps from a source with unfilled quota back to ``start``, or ``[]``.

    The last step adds new tokens and has no old source. Sources visited by a failed search can never lead to an
    unfilled quota again, so they are added to ``exhausted``.
    """
    steps = {
        source: (start, None, source) for source in start if source not in exhausted
    }
    queue = deque(steps)
    while queue:
        source = queue.popleft()
        if remaining_quotas[source]:
            path = [steps[source]]
            while path[-1][0] != start:
                path.append(steps[path[-1][1]])
            return path
        for pattern in +flow[source]:
            for neighbour in pattern:
                if neighbour not in steps and neighbour not in exhausted:
                    steps[neighbour] = (pattern, source, neighbour)
                    queue.append(neighbour)
    exhausted.update(steps)
    return []


def fill_capacity(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the indices of a subset of ``sizes`` whose sum is close to ``capacity``, preferring earlier items.

    After a greedy pass, the last few selected and smallest few skipped items are reselected by solving for the closest
    subset sum. The result is optimal for short lists and usually an exact fit for long ones.
    """
    selected, skipped = [], []
    for index, size in enumerate(sizes):
        fits = size <= capacity
        (selected if fits else skipped).append(index)
        capacity -= size * fits
    selected, candidates = (
        selected[:-_MAX_SWAP_CANDIDATES],
        selected[-_MAX_SWAP_CANDIDATES:],
    )
    capacity += sum(sizes[index] for index in candidates)
    candidates += sorted(skipped, key=sizes.__getitem__)[:_MAX_SWAP_CANDIDATES]

    # Bit n of subset_sums[i] is set if a subset of the first i candidates sums to n.
    subset_sums = list(
        accumulate(
            candidates, lambda bits, index: bits | bits << sizes[index], initial=1
        )
    )
    above = subset_sums[-1] >> capacity
    below = subset_sums[-1] & (1 << capacity) - 1
    nearest_sums = [capacity + (above & -above).bit_length() - 1] * bool(above) + [
        below.bit_length() - 1
    ] * bool(below)
    total = min(
        nearest_sums, key=lambda subset_sum: (abs(subset_sum - capacity), subset_sum)
    )
    for index, previous_sums in reversed(list(zip(candidates, subset_sums))):
        if not previous_sums >> total & 1:
            selected.append(index)
            total -= sizes[index]
    return selected
