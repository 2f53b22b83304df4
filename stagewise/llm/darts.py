"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element seeds a Poisson process of points ("darts") on a plane with a weight axis and a time axis. A dart hits
a set if it lies below the set's weight for that element, and is assigned to one signature coordinate. Each coordinate
keeps its earliest hit, so two sets collide on it with probability equal to their weighted Jaccard similarity.
The cost is about one dart per element, or ``k log k`` for a small set, rather than ``k`` per element.

The weight axis is divided into regions of width 1, 2, 4 and so on, and each region along time into areas of size 1.
An area's darts are derived from its hash alone, so only the relevant areas are evaluated.
"""

import math
from typing import NamedTuple

import numpy as np

from stagewise.llm.arrays import (
    combine_hashes,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)

# The Poisson CDF with mean 1, scaled to 64 bits: an area holds more than n darts if its hash exceeds entry n.
_POISSON_CDF_THRESHOLDS = [
    np.uint64(2**64 * sum(1 / math.factorial(i) for i in range(n + 1)) / math.e)
    for n in range(14)
]


class _Regions(NamedTuple):
    """Weight-axis regions. ``fill`` is the fraction of a region's width below the weight, in units of 1/65,536."""

    owner: np.ndarray
    seed: np.ndarray
    width: np.ndarray
    fill: np.ndarray


def compute_signatures(
    elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of length ``num_hashes`` per set of distinct 64-bit elements. Sets need a positive total weight."""
    total_weights = segment_sums(weights, bounds)
    if not (total_weights > 0).all():
        raise ValueError("Every set needs an element of positive weight.")
    regions = _build_regions(elements, weights, segment_ids(np.diff(bounds)))
    min_times = np.full((len(total_weights), num_hashes), np.inf)
    start_times = np.zeros(len(total_weights), np.int64)
    end_times = np.ceil(num_hashes * math.log(num_hashes) / total_weights).astype(
        np.int64
    )
    while len(regions.owner):
        _throw_darts(regions, start_times, end_times, min_times)
        unfinished = np.isinf(min_times).any(axis=1)[regions.owner]
        regions = _Regions(*(values[unfinished] for values in regions))
        start_times = end_times
        end_times = end_times + np.ceil(1.5 * num_hashes / total_weights).astype(
            np.int64
        )
    return min_times.view(np.uint64)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each of the ``num_bands`` equal-sized LSH bands of every signature. Different bands never share a key."""
    keys = np.broadcast_to(
        np.arange(num_bands, dtype=np.uint64), (len(signatures), num_bands)
    )
    for coordinates in np.split(
        mix64(signatures), signatures.shape[1] // num_bands, axis=1
    ):
        keys = combine_hashes(keys, coordinates)
    return keys


def _build_regions(
    elements: np.ndarray, weights: np.ndarray, set_ids: np.ndarray
) -> _Regions:
    region_counts = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_ids = segment_ids(region_counts)
    width = 1 << concat_ranges(0, region_counts)
    fill = (weights[element_ids] - (width - 1)) / width
    return _Regions(
        set_ids[element_ids],
        combine_hashes(elements[element_ids], width),
        width,
        (fill * 65536).astype(np.int64),
    )


def _throw_darts(
    regions: _Regions,
    start_times: np.ndarray,
    end_times: np.ndarray,
    min_times: np.ndarray,
) -> None:
    """Update ``min_times`` in place with the darts that hit each set between its start and end time."""
    num_hashes = min_times.shape[1]
    area_counts = (end_times - start_times)[regions.owner] * regions.width
    region_ids = segment_ids(area_counts)
    area_ids = concat_ranges(start_times[regions.owner] * regions.width, area_counts)
    area_hashes = dart_hashes = combine_hashes(regions.seed[region_ids], area_ids)
    for threshold in _POISSON_CDF_THRESHOLDS:
        active = np.flatnonzero(area_hashes > threshold)
        if not len(active):
            return
        area_hashes = area_hashes[active]
        region_ids = region_ids[active]
        area_ids = area_ids[active]
        dart_hashes = mix64(dart_hashes[active])
        bits = dart_hashes.view(np.int64)
        coordinate = (bits & 0xFFFF) * num_hashes >> 16
        weight_offset = bits >> 16 & 0xFFFF
        time_offset = bits >> 32 & 0xFFFFFFFF
        time = (area_ids + time_offset / 2**32) / regions.width[region_ids]
        time[weight_offset >= regions.fill[region_ids]] = np.inf
        np.minimum.at(
            min_times.reshape(-1),
            regions.owner[region_ids] * num_hashes + coordinate,
            time,
        )
