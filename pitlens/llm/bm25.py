"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

Blocks are ranges of entry ids shared by all terms (Dimopoulos et al., 2013), so summing the block
maxima of a query's terms prunes most blocks without reading any postings. WAND traverses the
remaining blocks, vectorised across all queries in a batch.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd

from pitlens.llm.arrays import Lists, counts_to_offsets, concat_ranges, run_start_mask

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

# To bound memory, queries are searched in batches that read about this many block maxima.
_MAXIMA_PER_STEP = 2**19


class Bm25Index:
    """An index for finding all entries whose normalised BM25 score for a query meets a threshold.

    Each score is divided by the entry's maximum, which is its score against its own words. This
    lets a single threshold work for both short and long entries.

    Args:
        entries: the word hashes of each entry.
        block_entries: entries per block. Smaller blocks give tighter maxima, but more of them.
    """

    def __init__(
        self, entries: Lists, k1: float = 1.2, b: float = 0.75, block_entries: int = 4
    ):
        self._size = max(len(entries), 1)
        self._n_blocks = -(-self._size // block_entries)
        codes, vocabulary = pd.factorize(entries.values)
        self._vocabulary = pd.Index(vocabulary)

        # Encode postings as ``term * size + entry`` so one sorted array holds all posting lists.
        self._postings, tf = np.unique(
            codes * self._size + entries.owners, return_counts=True
        )
        terms, entry_ids = np.divmod(self._postings, self._size)
        doc_freq = np.bincount(terms)[terms]
        idf = np.log(1 + (self._size - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = (
            entries.counts[entry_ids] * self._size / max(len(entries.values), 1)
        )
        weights = idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * relative_length))
        self._impacts = weights / np.bincount(entry_ids, weights)[entry_ids]

        # A run is the postings of one term in one block.
        blocks = entry_ids // block_entries
        run_starts = np.flatnonzero(run_start_mask(terms) | run_start_mask(blocks))
        self._run_bounds = np.append(run_starts, len(terms))
        self._run_blocks = blocks[run_starts]
        self._run_maxima = np.maximum.reduceat(self._impacts, run_starts)
        self._runs_per_term = np.bincount(terms[run_starts])
        self._first_run_of_term = counts_to_offsets(self._runs_per_term)

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 for out-of-vocabulary words."""
        return self._vocabulary.get_indexer(words)

    def search(
        self, queries: Lists, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, entry_id, score)`` for every score of at least ``threshold``.

        Each query is a list of term ids.
        """
        queries = self._distinct_terms(queries)
        cum_cost = np.cumsum(
            queries.sums(self._runs_per_term[queries.values]) + self._n_blocks
        )
        batch_starts = np.flatnonzero(
            run_start_mask(cum_cost // _MAXIMA_PER_STEP)
        ).tolist()
        for start, stop in pairwise([*batch_starts, len(queries)]):
            search_ids, runs = self._live_blocks(
                queries.take(np.arange(start, stop)), threshold
            )
            for hit_search_ids, entry_ids, scores in self._wand(
                search_ids, runs, threshold
            ):
                query_ids = start + hit_search_ids // self._n_blocks
                yield from zip(query_ids.tolist(), entry_ids.tolist(), scores.tolist())

    def _distinct_terms(self, queries: Lists) -> Lists:
        in_vocab = queries.where(queries.values >= 0)
        keys = np.sort(in_vocab.owners << 32 | in_vocab.values)
        keys = keys[run_start_mask(keys)]
        return Lists(
            keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(queries) + 1) << 32)
        )

    def _live_blocks(
        self, queries: Lists, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the search ids (``query * n_blocks + block``) and runs that survive pruning."""
        counts = self._runs_per_term[queries.values]
        runs = concat_ranges(self._first_run_of_term[queries.values], counts)
        search_ids = (
            np.repeat(queries.owners * self._n_blocks, counts) + self._run_blocks[runs]
        )
        is_candidate = np.bincount(search_ids, self._run_maxima[runs]) >= threshold
        candidates = np.flatnonzero(is_candidate[search_ids])
        return search_ids[candidates], runs[candidates]

    def _wand(
        self, search_ids: np.ndarray, runs: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND with one cursor per run, scoring one pivot per search in each iteration."""
        cursors = self._run_bounds[runs]
        while len(cursors):
            entry_ids = self._postings[cursors] % self._size
            order = np.argsort(search_ids * self._size + entry_ids, kind="stable")
            search_ids, runs = search_ids[order], runs[order]
            cursors = cursors[order]
            entry_ids = entry_ids[order]
            search_starts = np.flatnonzero(run_start_mask(search_ids))
            maxima = Lists(self._run_maxima[runs], np.append(search_starts, len(runs)))

            # The pivot is the first entry whose cumulative score upper bound meets the threshold.
            # The tolerance allows for floating-point error in the cumulative sum.
            cum_maxima = np.cumsum(maxima.values)
            upper_bounds = (
                cum_maxima - (cum_maxima - maxima.values)[search_starts][maxima.owners]
            )
            candidates = np.where(
                upper_bounds >= threshold - 1e-6, entry_ids, self._size
            )
            pivots = np.minimum.reduceat(candidates, search_starts)

            targets = self._postings[cursors] - entry_ids + pivots[maxima.owners]
            cursors = np.maximum(cursors, np.searchsorted(self._postings, targets))
            stops = self._run_bounds[runs + 1]
            on_pivot = (cursors < stops) & (
                self._postings.take(cursors, mode="clip") == targets
            )
            scores = maxima.sums(self._impacts.take(cursors, mode="clip") * on_pivot)
            hits = scores >= threshold
            yield search_ids[search_starts[hits]], pivots[hits], scores[hits]

            cursors += on_pivot
            active = cursors < stops
            search_ids = search_ids[active]
            runs = runs[active]
            cursors = cursors[active]
