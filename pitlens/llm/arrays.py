"""NumPy utilities for ragged arrays and vectorised 64-bit string hashing."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map each integer to a deterministic pseudo-random 64-bit value."""
    return mix64((values.astype(np.uint64) + 1) * GOLDEN_GAMMA)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:stop]``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_block(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (u64_view[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view("u8") * GOLDEN_GAMMA
        )

    lengths = stops - starts
    hashes = hash_block(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    offsets = concat_ranges(1, extra_blocks) * 8
    np.add.at(
        hashes,
        span_ids,
        hash_block(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes


@dataclass
class Lists:
    """A ragged array in which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_utf8(cls, texts: pa.Array) -> "Lists":
        """Build a list of UTF-8 bytes for each string. Nulls become empty lists."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_arrow(cls, lists: pa.Array, if_null: int = 0) -> "Lists":
        """Convert an Arrow list array. Null lists become empty and null elements ``if_null``."""
        counts = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(if_null).to_numpy(), counts_to_offsets(counts)
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.counts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per list. The weights must be aligned with ``values``."""
        return np.bincount(self.owners, weights, len(self))

    def take(self, indices: np.ndarray) -> "Lists":
        """Select the lists at ``indices``."""
        counts = self.counts[indices]
        return Lists(
            self.values[concat_ranges(self.bounds[indices], counts)],
            counts_to_offsets(counts),
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> "Lists":
        """Sort and deduplicate each list."""
        values = self.values.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            values[start:stop].sort()
        is_run_start = run_start_mask(values)
        is_run_start[self.bounds[:-1][self.counts > 0]] = True
        return Lists(values, self.bounds).where(is_run_start)

    def shingles(self, width: int) -> "Lists":
        """Hash each sliding window of ``width`` consecutive hashes.

        A list shorter than ``width`` produces one shingle, or none if it is empty.
        """
        padding = width - 1
        padded = np.zeros(len(self.values) + padding * (len(self) + 1), np.uint64)
        padded[np.arange(len(self.values)) + padding * self.owners] = self.values
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(width):
            hashes *= GOLDEN_GAMMA
            hashes += padded[shift : shift + len(hashes)]
        counts = np.maximum(self.counts - padding, self.counts > 0)
        starts = self.bounds[:-1] + padding * np.arange(len(self))
        return Lists(
            mix64(hashes[concat_ranges(starts, counts)]), counts_to_offsets(counts)
        )

    def to_arrow(self, is_null: pa.Array | None = None) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.values, mask=is_null
        )

    def to_strings(self) -> pa.Array:
        """Convert lists of UTF-8 bytes to an Arrow string array."""
        buffers = pa.py_buffer(self.bounds.astype(np.int32)), pa.py_buffer(self.values)
        return pa.StringArray.from_buffers(len(self), *buffers)
