"""SuperMinHash signatures (Ertl, 2017) and LSH band keys.

In standard MinHash, each element draws an independent value for every signature position. Here it
draws a random permutation of the positions and generates a candidate ``rank + fraction`` for each.
Two signatures still match at a position with probability equal to the sets' Jaccard similarity, but
positions are negatively correlated, which reduces variance. Once every position is below a given
rank, candidates of that rank cannot lower it, so large sets need only the first few ranks.
"""

import numpy as np

from pitlens.llm.arrays import Lists, mix64, splitmix64

# Permutations take one byte per element and position, so elements are batched to bound memory.
_ELEMENTS_AT_ONCE = 2**16


def compute_signatures(sets: Lists, size: int) -> np.ndarray:
    """Compute a signature of ``size`` values for each set of 64-bit hashes.

    Each value packs the rank in its high 32 bits and the fraction in its low 32 bits. An empty set
    has the sentinel rank ``size`` at every position, which no element can produce.
    """
    signatures = np.full((len(sets), size), size << 32, np.uint64)
    for start in range(0, len(sets.values), _ELEMENTS_AT_ONCE):
        batch = slice(start, start + _ELEMENTS_AT_ONCE)
        set_ids = sets.owners[batch]
        _update_signatures(
            signatures[set_ids[0] : set_ids[-1] + 1],
            sets.values[batch],
            set_ids - set_ids[0],
        )
    return signatures


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update signatures in place, one Fisher-Yates step per rank, until no value can decrease."""
    size = signatures.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    for rank, seed in enumerate(splitmix64(np.arange(size))):
        hashes = mix64(elements + seed)
        swap_indices = (
            offsets + rank + ((hashes >> 32) * (size - rank) >> 32).view(np.int64)
        )
        positions = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        candidates = hashes & 0xFFFFFFFF | rank << 32
        np.minimum.at(signatures.reshape(-1), set_ids * size + positions, candidates)

        is_active = (signatures.max(axis=1) >> 32 > rank)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        offsets = offsets[is_active]
        if not len(elements):
            break


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute a 64-bit key for each band of each signature. Different bands never share a key."""
    num_signatures, size = signatures.shape
    position_hashes = mix64(signatures + splitmix64(np.arange(size)))
    return (
        position_hashes.reshape(num_signatures, num_bands, size // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )
