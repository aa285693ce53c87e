"""BagMinHash signatures of multisets (Ertl, "BagMinHash", 2018).

Every element has one Poisson process of rate 1 for each weight level 1, 2, 3 and so on. A bag
uses the levels up to the element's count. Each point is assigned to one signature component,
which keeps its earliest point. The probability that two bags match in a component then equals
their weighted Jaccard similarity.

Levels are not simulated individually. They form a tree whose upper nodes are the ranges (0, 1],
(1, 2], (2, 4], (4, 8] and so on. A node runs one process at the summed rate of its levels, and
random bits assign each point to a level. A process stops as soon as its time exceeds the maximum
in its bag's signature, which for a long text is usually after one point.
"""

from dataclasses import dataclass

import numpy as np

from skymart.llm.arrays import GOLDEN_GAMMA, mix64, owners, ranges, run_offsets
from skymart.llm.words import Words

_ELEMENT_ID_MASK = np.uint64((1 << 24) - 1)
_INFINITY_BITS = np.array(np.inf).view(np.uint64)
_POINTS_PER_STEP = 1 << 16
_MAX_STRIDE = 128


@dataclass(frozen=True)
class Bags:
    """Multisets stored as parallel arrays of bag index, element hash and occurrence count."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray


def shingle_bags(words: Words, shingle_size: int) -> Bags:
    """Build a multiset of shingles for each text."""
    text_ids, shingles = words.shingles(shingle_size)
    order = np.argsort(shingles + text_ids.view(np.uint64) * GOLDEN_GAMMA)
    text_ids = text_ids[order]
    shingles = shingles[order]
    offsets = run_offsets(text_ids, shingles)
    return Bags(
        len(words.counts),
        text_ids[offsets[:-1]],
        shingles[offsets[:-1]],
        np.diff(offsets),
    )


def signatures(bags: Bags, num_components: int) -> np.ndarray:
    """Compute one signature row of `num_components` values per bag. Empty bags get all zeros."""
    node_counts = np.frexp(bags.weights - 1)[1] + 1
    element_indices = owners(node_counts)
    depths = ranges(0, node_counts)
    lower_bounds = (1 << depths) >> 1
    widths = np.maximum(lower_bounds, 1).view(np.uint64)[:, None]
    levels_used = (bags.weights[element_indices] - lower_bounds).view(np.uint64)[
        :, None
    ]
    rng_states = mix64(bags.elements[element_indices] + depths.view(np.uint64))[:, None]
    times = np.zeros(rng_states.shape)
    bag_ids = bags.owners[element_indices]

    # Encode each point as its arrival time, with the low bits replaced by a random identifier.
    min_points = np.full((bags.count, num_components), _INFINITY_BITS)
    while len(bag_ids):
        stride = min(max(_POINTS_PER_STEP // len(bag_ids), 1), _MAX_STRIDE)
        rng_states = (
            rng_states + np.arange(1, stride + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )
        draws = mix64(rng_states)
        interarrival_times = -np.log(((draws >> 12) + 0.5) * 2.0**-52) / widths
        interarrival_times[:, :1] += times
        times = np.cumsum(interarrival_times, axis=1)
        draws = mix64(draws)
        is_accepted = ((draws >> 24) & (widths - 1)) < levels_used
        flat_indices = bag_ids[:, None] * num_components + (
            (draws >> 44) * num_components >> 20
        ).view(np.int64)
        points = times.view(np.uint64) & ~_ELEMENT_ID_MASK | draws & _ELEMENT_ID_MASK
        np.minimum.at(
            min_points.ravel(), flat_indices[is_accepted], points[is_accepted]
        )

        active = np.flatnonzero(
            (points[:, -1] & ~_ELEMENT_ID_MASK) <= min_points.max(axis=1)[bag_ids]
        )
        bag_ids = bag_ids[active]
        widths = widths[active]
        levels_used = levels_used[active]
        rng_states = rng_states[active, -1:]
        times = times[active, -1:]
    return min_points & _ELEMENT_ID_MASK
