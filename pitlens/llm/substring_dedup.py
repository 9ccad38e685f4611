"""Substring deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk starts at every word whose hash is the
minimum of some window of ``max_chunk_words`` words. Boundaries therefore depend only on nearby
bytes, so an insertion changes only the surrounding chunks. Using window minima instead of a bit
mask bounds the chunk length without forced boundaries, which would misalign duplicate passages.

Chunks are then deduplicated by digest across the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, when

from pitlens.llm.arrays import (
    Lists,
    counts_to_offsets,
    hash_spans,
    splitmix64,
    run_start_mask,
)
from pitlens.llm.batches import (
    SMALL_BATCH_BYTES,
    limit_arrow_batch_bytes,
    sanitize_utf8,
    iter_slices,
    make_struct_array,
)
from pitlens.llm.columns import expand_struct
from pitlens.llm.words import Words
from pitlens.operators.relational import unique_column_name
from pitlens.operators.skew import skew_join

# A 16-bit gear hash depends only on the last 16 bytes, so duplicates resynchronise within 8 words.
_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)
_GEAR_WINDOW_BYTES = 16

_CHUNKS_PER_BATCH = 2**19

_OCCURRENCE_SCHEMA = "digest long, doc_id long, beaten boolean"
_RESULT_SCHEMA = """
    text string, n_chunks long, removed_words long, removed_bytes long,
    removed_spans array<struct<start: long, stop: long>>
"""


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size and minimum duplicate length for substring deduplication.

    The chunks at either end of a duplicate passage overlap the surrounding text and are kept. With
    the defaults that is at most 27 words, so duplicates of over 50 words are always detected.

    Attributes:
        max_chunk_words: the maximum chunk length; the average is about half of this.
        min_run_words: the minimum total word count for a run of duplicate chunks to be removed,
            which preserves common phrases.
    """

    max_chunk_words: int = 10
    min_run_words: int = 24


def remove_repeats(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages that occur earlier in the same ``text`` or under a lower ``doc_id``.

    Returns every row with its new ``text``, ``n_chunks``, ``removed_words``, ``removed_bytes`` and
    ``removed_spans`` (UTF-8 byte offsets into the original text), overwriting columns with the same
    names. The first occurrence of a passage is always kept, and a full duplicate becomes empty.

    Null and blank texts are unchanged. Rows that share an id are not deduplicated against each
    other, so identical rows get the same result. A row with a null id is compared only with itself.
    """
    joined, result, temp_cols = _prepare_dedup(docs, chunking)
    return expand_struct(joined, result).drop(*temp_cols)


def deduplicate_substrings(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate ``text`` like ``remove_repeats``, without adding any columns."""
    joined, result, temp_cols = _prepare_dedup(docs, chunking)
    return joined.withColumn("text", result["text"]).drop(*temp_cols)


def gear_hashes(texts: Lists, positions: Lists) -> np.ndarray:
    """Compute each text's gear hash, ``hash = (hash << 1) + GEAR[byte]``, up to each position."""
    hashes = np.concatenate([np.zeros(1, np.uint16), _GEAR_TABLE[texts.values]])
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    text_starts = texts.bounds[positions.owners]
    distance = np.minimum(positions.values - text_starts, _GEAR_WINDOW_BYTES)
    previous_text_carry = hashes[text_starts].astype(np.int64) << distance
    return (hashes[positions.values] - previous_text_carry).astype(np.uint16)


class Chunks:
    """Content-defined chunks for a batch of texts, fully covering each text that contains a word.

    Attributes:
        texts: the bytes of each text.
        digests: the 64-bit chunk digests of each text. Each includes the gear hash at the chunk's
            start, so adjacent chunks overlap and a run of duplicates is not a coincidental match.
        starts, stops: the byte offsets of each chunk in ``texts.values``.
        n_words: the word count of each chunk.
    """

    def __init__(self, texts: pa.Array, max_words: int):
        words = Words.between_spaces(texts)
        self.texts = words.texts
        positions = Lists(words.starts, words.bounds)
        hashes = gear_hashes(self.texts, positions)
        is_text_start = run_start_mask(positions.owners)
        first_words = np.flatnonzero(
            is_text_start | _window_minima(hashes, positions.owners, max_words)
        )

        text_indices = positions.owners[first_words]
        is_first = is_text_start[first_words]
        is_last = np.roll(is_first, -1)
        self.starts = np.where(
            is_first, self.texts.bounds[text_indices], words.starts[first_words]
        )
        self.stops = np.where(
            is_last, self.texts.bounds[text_indices + 1], np.roll(self.starts, -1)
        )
        self.n_words = np.diff(first_words, append=len(hashes))
        digests = hash_spans(self.texts.values, self.starts, self.stops) + splitmix64(
            hashes[first_words]
        )
        self.digests = Lists(
            digests.view(np.int64), np.searchsorted(first_words, words.bounds)
        )


def _window_minima(values: np.ndarray, group_ids: np.ndarray, width: int) -> np.ndarray:
    """Flag values that are the minimum of some window of ``width`` values within their group."""

    def reduce_windows(ufunc: np.ufunc, padded: np.ndarray) -> np.ndarray:
        return reduce(
            ufunc, (padded[shift : shift + len(values)] for shift in range(width))
        )

    padding = np.full(width - 1, -1, np.int32)
    minima = reduce_windows(np.minimum, np.concatenate([values, padding]))
    minima[group_ids != np.concatenate([group_ids, padding])[width - 1 :]] = -1
    return reduce_windows(np.maximum, np.concatenate([padding, minima])) == values


def _prepare_dedup(
    docs: DataFrame, chunking: ChunkingConfig
) -> tuple[DataFrame, Column, list[str]]:
    """Return ``docs`` with two temporary columns, the result struct, and those columns' names."""
    limit_arrow_batch_bytes(SMALL_BATCH_BYTES)
    join_key = unique_column_name(docs, "key")
    duplicates_col = unique_column_name(docs, "repeats")
    duplicates = _find_duplicate_chunks(docs, chunking).toDF(join_key, duplicates_col)

    def deduplicate_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, digests in batches:
            for rows in iter_slices(texts):
                yield _remove_duplicate_spans(
                    texts[rows], Lists.of_arrow(digests[rows]), chunking
                )

    result = arrow_udf(deduplicate_batches, _RESULT_SCHEMA)(
        sanitize_utf8("text"), duplicates_col
    )
    keyed = docs.withColumn(join_key, col("doc_id").cast("long"))
    return skew_join(keyed, duplicates, join_key), result, [join_key, duplicates_col]


def _find_duplicate_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return, per ``doc_id``, the chunk digests that also occur under a lower id.

    Chunks already marked as duplicates within their task (``beaten``) skip the global comparison.
    This limits skew: even a hot digest sends only one row per half million chunks to a single task.
    """
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), sanitize_utf8("text").alias("text")
    )
    chunks = texts.mapInArrow(
        partial(_iter_chunk_occurrences, chunking), _OCCURRENCE_SCHEMA
    )
    digest_window = Window.partitionBy("digest", when(col("beaten"), col("doc_id")))
    is_duplicate = col("beaten") | (col("doc_id") > F.min("doc_id").over(digest_window))
    duplicates = chunks.withColumn("is_repeat", is_duplicate).where("is_repeat")
    return duplicates.groupBy("doc_id").agg(collect_set("digest"))


def _iter_chunk_occurrences(
    chunking: ChunkingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    digests, doc_ids = [], []
    for batch_slice in (
        batch[rows] for batch in batches for rows in iter_slices(batch["text"])
    ):
        doc_digests = Chunks(
            batch_slice["text"], chunking.max_chunk_words
        ).digests.distinct()
        digests.append(doc_digests.values)
        doc_ids.append(batch_slice["doc_id"].to_numpy()[doc_digests.owners])
        if sum(map(len, digests)) >= _CHUNKS_PER_BATCH:
            yield _deduplicate_locally(np.concatenate(digests), np.concatenate(doc_ids))
            digests, doc_ids = [], []
    if digests:
        yield _deduplicate_locally(np.concatenate(digests), np.concatenate(doc_ids))


def _deduplicate_locally(digests: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
    codes, unique_digests = pd.factorize(digests)
    min_doc_ids = np.full(len(unique_digests), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[codes]
    return pa.record_batch(
        {
            "digest": np.concatenate([unique_digests, digests[is_duplicate]]),
            "doc_id": np.concatenate([min_doc_ids, doc_ids[is_duplicate]]),
            "beaten": np.repeat(
                [False, True], [len(unique_digests), is_duplicate.sum()]
            ),
        }
    )


def _remove_duplicate_spans(
    texts: pa.Array, seen_digests: Lists, chunking: ChunkingConfig
) -> pa.Array:
    chunks = Chunks(texts, chunking.max_chunk_words)
    text_indices = chunks.digests.owners
    keys = [
        digests.values.view("u8") + splitmix64(digests.owners)
        for digests in (seen_digests, chunks.digests)
    ]
    is_duplicate = pd.Index(np.concatenate(keys)).duplicated()[
        len(seen_digests.values) :
    ]

    is_run_start = run_start_mask(is_duplicate) | run_start_mask(text_indices)
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.flatnonzero(np.roll(is_run_start, -1))
    run_words = np.add.reduceat(chunks.n_words, run_starts)
    remove_mask = is_duplicate[run_starts] & (run_words >= chunking.min_run_words)
    starts = chunks.starts[run_starts[remove_mask]]
    stops = chunks.stops[run_ends[remove_mask]]
    span_rows = text_indices[run_starts[remove_mask]]

    original = chunks.texts
    spans = Lists(
        make_struct_array(
            start=starts - original.bounds[span_rows],
            stop=stops - original.bounds[span_rows],
        ),
        counts_to_offsets(np.bincount(span_rows, minlength=len(texts))),
    )
    keep_mask = np.ones(len(original.values), bool)
    for start, stop in zip(starts, stops):
        keep_mask[start:stop] = False
    removed_bytes = spans.sums(stops - starts).astype(np.int64)
    deduplicated = Lists(
        original.values[keep_mask], counts_to_offsets(original.counts - removed_bytes)
    )
    return make_struct_array(
        text=pc.if_else(texts.is_null(), None, deduplicated.to_strings()),
        n_chunks=chunks.digests.counts,
        removed_words=spans.sums(run_words[remove_mask]).astype(np.int64),
        removed_bytes=removed_bytes,
        removed_spans=spans.to_arrow(),
    )
