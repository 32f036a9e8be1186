"""Plans place every piece once and need no more sequences than best fit."""

import random

from notetopics.llm import packing


def best_fit(histogram, capacity):
    """Sequences that best fit in falling order needs."""
    free = [0] * (capacity + 1)
    opened = 0
    for size in sorted(histogram, reverse=True):
        for _ in range(histogram[size]):
            gap = next((g for g in range(size, capacity + 1) if free[g]), None)
            if gap is None:
                gap, opened = capacity, opened + 1
            else:
                free[gap] -= 1
            free[gap - size] += 1
    return opened


def test_plans_are_whole_and_at_least_as_tight_as_best_fit():
    rng = random.Random(6)
    for high in (64, 40, 20):
        histogram = {s: rng.randint(1, 60) for s in rng.sample(range(1, high + 1), 15)}
        slots = packing.fewest_sequences(histogram, 64)
        filled, ranks = {}, {s: [] for s in histogram}
        for size, first, last, sequence, place in slots:
            for i in range(last - first):
                ranks[size].append(first + i)
                filled.setdefault(sequence + i, []).append((place, size))
        assert {s: sorted(r) for s, r in ranks.items()} == {s: list(range(n)) for s, n in histogram.items()}
        for parts in filled.values():
            ends = [0] + [place + size for place, size in sorted(parts)]
            assert [place for place, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64
        assert len(filled) <= best_fit(histogram, 64)
    assert packing.fewest_sequences({}, 64) == []
