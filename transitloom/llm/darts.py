"""DartMinHash (Christiani, 2020): weighted MinHash signatures at a cost nearly independent of signature length.

Each element defines a unit-rate Poisson process of points ("darts") in the (weight, rank) plane. Darts are
seeded by the element's hash, so they are identical across sets. A set accepts the darts below its weight for
that element. Each dart is hashed to one signature coordinate, which keeps the minimum accepted rank. The
probability that two sets match in a coordinate equals their weighted Jaccard similarity.

Only low-rank darts can be minima, so only those are generated: about k ln k for k coordinates, plus one pass
over the elements. The weight axis is split into regions of doubling width, and each region into unit areas.
"""

import math

import numpy as np

from transitloom.llm.arrays import expand, mix

# CDF of the Poisson distribution with mean 1, used to sample the number of darts per unit area.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(18)])


def compute_dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return one uint64 signature row per set in `set_ids`. Sets must be non-empty and weights positive."""
    total_weights = np.bincount(set_ids, weights)
    min_ranks = np.full((len(total_weights), n_coordinates), np.inf)
    n_darts = n_coordinates * (math.log(n_coordinates) + 2)
    while len(set_ids):
        element_idx, ranks, dart_hashes = _generate_darts(
            elements, weights, n_darts / total_weights[set_ids]
        )
        coordinates = (_hash_to_uniform(dart_hashes) * n_coordinates).astype(np.int64)
        np.minimum.at(
            min_ranks.reshape(-1),
            set_ids[element_idx] * n_coordinates + coordinates,
            ranks,
        )
        # Retry with double the rank limit for the few sets that still have an empty coordinate.
        retry_mask = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[retry_mask]
        elements = elements[retry_mask]
        weights = weights[retry_mask]
        n_darts = 2 * n_darts
    return min_ranks.view(np.uint64)


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and hash of each dart below its element's weight and rank limit."""
    element_idx, region_idx = expand(np.ceil(np.log2(weights + 1)).astype(np.int64))
    widths = np.ldexp(1.0, region_idx)
    strip_idx, row_idx = expand(
        np.ceil(rank_limits[element_idx] * widths).astype(np.int64)
    )
    seeds = mix(
        mix(elements[element_idx] + region_idx.view(np.uint64))[strip_idx]
        + row_idx.view(np.uint64)
    )

    area_idx, dart_idx = expand(np.searchsorted(_POISSON_CDF, _hash_to_uniform(seeds)))
    element_idx = element_idx[strip_idx[area_idx]]
    widths = widths[strip_idx[area_idx]]
    rank_hashes = mix(seeds[area_idx] + dart_idx.view(np.uint64))
    weight_hashes = mix(rank_hashes)
    ranks = (row_idx[area_idx] + _hash_to_uniform(rank_hashes)) / widths
    dart_weights = widths * (1 + _hash_to_uniform(weight_hashes)) - 1
    accepted_idx = np.flatnonzero(
        (ranks < rank_limits[element_idx]) & (dart_weights < weights[element_idx])
    )
    return (
        element_idx[accepted_idx],
        ranks[accepted_idx],
        mix(weight_hashes[accepted_idx]),
    )
