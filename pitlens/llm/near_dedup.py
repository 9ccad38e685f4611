"""Cluster near-duplicate documents with SuperMinHash, LSH banding, verification and union-find.

Two documents are candidates if a band of their signatures hashes to the same bucket. A bucket may
hold a third of the corpus, so its pairs are never enumerated. Instead:

1. Documents with identical shingle sets are connected and deduplicated to one representative.
2. Candidates are partitioned into blocks of bounded size, each including the leaders of its
   buckets. A task verifies one block against the full shingle sets. The leaders connect the blocks
   of a large cluster.
3. A bucket that still spans several components and several blocks may have undiscovered edges. Its
   members are assigned to new blocks, and any two blocks with candidates from different components
   are verified against each other. Every candidate pair is thus compared or transitively connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    nvl,
    pmod,
    struct,
    xxhash64,
)

from pitlens.llm.arrays import Lists, mix64
from pitlens.llm.batches import map_texts, sanitize_utf8, iter_slices, make_struct_array
from pitlens.llm.columns import broadcast_if_small, expand_struct
from pitlens.llm.superminhash import compute_band_keys, compute_signatures
from pitlens.llm.union_find import EDGE_SCHEMA, DisjointSets, find_roots, merge_roots
from pitlens.llm.words import Words
from pitlens.operators.relational import unique_column_name, union_all
from pitlens.operators.skew import skew_join, apply_bloom_filter
from pitlens.storage import materialize, materialize_with_cleanup

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_SKETCH_SCHEMA = "n_shingles long, digest_1 long, digest_2 long, buckets array<long>"
_LOW_DOC_FREQUENCY = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        shingle_words: words per shingle. Text is split on ASCII whitespace, with A-Z lowercased.
        min_percent: minimum Jaccard similarity, in percent, for two shingle sets to match.
        bands, band_rows: LSH signature shape. With the defaults, the false negative rate is below
            1 in 190,000 at exactly 75 percent similarity and 1 in 20 million at 80 percent.
        block_docs, block_shingles: approximate block size limits. They do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    block_docs: int = 200
    block_shingles: int = 500_000

    def shingle_sets(self, texts: pa.Array) -> Lists:
        """Return the distinct shingles of each text as 64-bit hashes."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        return words.hashes().shingles(self.shingle_words).distinct()


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. A
    text shorter than a shingle counts as one shingle. A null or blank text has no shingles and
    matches nothing. Rows that share an id are treated as one document with the matches of all
    their texts. A row with a null id matches nothing and is kept. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    return materialize_with_cleanup(lambda: _cluster_texts(texts, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster found by ``group_near_duplicates``, with its columns unchanged.

    Rows that share a kept id are deduplicated to one. All rows with a null id are kept.
    """
    join_key = unique_column_name(docs)
    clusters = group_near_duplicates(docs, similarity)
    id_counts = clusters.groupBy(col("doc_id").alias(join_key), "kept").count()
    duplicate_ids = materialize(id_counts.where("NOT kept OR count > 1"))

    def join_on_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids.select(join_key)),
            col("doc_id") == col(join_key),
            how,
        )

    deduplicated = join_on_ids(duplicate_ids.where("kept"), "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return join_on_ids(duplicate_ids, "left_anti").union(deduplicated)


def _cluster_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = map_texts("text", partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    sketches = materialize(expand_struct(texts, sketch).drop("text"))
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sketches, duplicate_edges = _deduplicate_sketches(valid_sketches)

    # The first pass does not distinguish components, so use a constant placeholder.
    members = _assign_blocks(
        _shared_bucket_members(unique_sketches).withColumn("component", lit(0)),
        similarity,
    )
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    candidates = texts.join(candidate_ids, "doc_id", "left_semi").withColumn(
        "text", sanitize_utf8("text")
    )
    candidates = materialize(candidates.distinct())

    edges = _verified_links(_build_leader_batches(members), candidates, similarity)
    roots = find_roots(edges.union(duplicate_edges))

    unresolved = _filter_unresolved_buckets(_with_components(members, roots))
    if not unresolved.isEmpty():
        remaining = _prune_candidates(unresolved, candidates, similarity)
        members = _assign_blocks(remaining.drop("block"), similarity)
        edges = _verified_links(
            _build_cross_block_batches(members), candidates, similarity
        )
        if not edges.isEmpty():
            roots = merge_roots(roots, edges)

    return _with_components(sketches, roots).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    sets = similarity.shingle_sets(texts)
    band_keys = compute_band_keys(
        compute_signatures(sets, similarity.bands * similarity.band_rows),
        similarity.bands,
    )

    def compute_digest(hashes: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
        return np.diff(prefix_sums[sets.bounds]).view(np.int64)

    return make_struct_array(
        n_shingles=sets.counts,
        digest_1=compute_digest(sets.values),
        digest_2=compute_digest(mix64(sets.values)),
        buckets=Lists(
            band_keys.ravel(), np.arange(len(texts) + 1) * similarity.bands
        ).to_arrow(),
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch per 128-bit set digest, and edges to it from its duplicates."""
    unique_sketches = materialize(
        sketches.groupBy(*_DIGEST_COLUMNS).agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *(any_value(name).alias(name) for name in ("n_shingles", "buckets")),
        )
    )
    originals = unique_sketches.where("copies > 1").select(
        *_DIGEST_COLUMNS, col("doc_id").alias("original")
    )
    duplicates = skew_join(
        sketches.select("doc_id", *_DIGEST_COLUMNS), originals, _DIGEST_COLUMNS, "inner"
    )
    return unique_sketches, materialize(
        duplicates.where("doc_id > original").select("doc_id", "original")
    )


def _shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return one row per document and ``bucket``, excluding singleton buckets."""
    members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared = materialize(
        members.groupBy("bucket").count().where("count > 1").drop("count")
    )
    return materialize(
        skew_join(
            apply_bloom_filter(members, shared, ["bucket"]),
            shared,
            "bucket",
            "left_semi",
        )
    )


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    return joined.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _assign_blocks(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return shared-bucket members with their bucket's ``leader`` and their document's ``block``.

    The leader is the member with the lowest id hash. Each document is grouped under its lowest-hash
    leader, so similar documents tend to be co-located. Documents in the leader's own component get
    separate blocks, which do not need to be compared with each other.
    """
    id_hash = xxhash64("doc_id")
    buckets = members.groupBy("bucket").agg(
        min_by("doc_id", id_hash).alias("leader"),
        min_by("component", id_hash).alias("leading_component"),
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared"),
    )
    shared = materialize(buckets.where("is_shared").drop("is_shared"))
    with_leaders = materialize(skew_join(members, shared, "bucket", "inner"))

    group_key = xxhash64("leader", col("component") == col("leading_component"))
    block_fraction = greatest(
        F.max("n_shingles") / similarity.block_shingles, lit(1 / similarity.block_docs)
    )
    docs = with_leaders.groupBy("doc_id").agg(
        min_by(group_key, xxhash64("leader")).alias("following"),
        block_fraction.alias("room"),
    )
    block_counts = docs.groupBy("following").agg(ceil(F.sum("room")).alias("blocks"))
    block_id = xxhash64("following", pmod(F.hash("doc_id"), nvl("blocks", lit(1))))
    doc_blocks = skew_join(
        docs, materialize(block_counts.where("blocks > 1")), "following"
    )
    return materialize(
        with_leaders.join(
            doc_blocks.select("doc_id", block_id.alias("block")), "doc_id"
        )
    )


def _build_leader_batches(members: DataFrame) -> DataFrame:
    """Build one ``batch`` per block, containing its documents and their bucket leaders."""
    doc_or_leader_id = explode(array("doc_id", "leader")).alias("doc_id")
    batches = members.select(col("block").alias("batch"), doc_or_leader_id)
    return batches.withColumn("component", col("doc_id"))


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Keep members of buckets spanning multiple components and blocks, adding bucket ``size``."""
    spans_multiple = [
        F.min(column) < F.max(column) for column in ("component", "block")
    ]
    buckets = members.groupBy("bucket").agg(
        (spans_multiple[0] & spans_multiple[1]).alias("is_open"),
        count("*").alias("size"),
    )
    unresolved = skew_join(
        members, materialize(buckets.where("is_open")), "bucket", "inner"
    )
    return materialize(
        unresolved.select(
            "doc_id", "n_shingles", "bucket", "component", "block", "size"
        )
    )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune members of large buckets that provably cannot match another component in the bucket.

    A document's ``private`` shingles occur in no other component, which gives an upper bound on its
    Jaccard similarity. In linear time, this prunes documents that share only boilerplate, and
    copies whose own edits already put them below the threshold against the bucket's shortest text.
    """
    is_large_bucket = col("size") > similarity.block_docs // 8
    large_buckets = members.where(is_large_bucket)
    if large_buckets.isEmpty():
        return members

    def can_meet_threshold(other_size: Column) -> Column:
        max_overlap = col("n_shingles") - nvl("private", lit(0))
        min_union = col("n_shingles") + greatest(other_size - max_overlap, lit(0))
        return 100 * max_overlap >= similarity.min_percent * min_union

    docs = materialize(large_buckets.select("doc_id", "component", "block").distinct())
    member_texts = texts.join(docs, "doc_id")
    with_counts = large_buckets.join(
        _count_private_shingles(member_texts, similarity), "doc_id", "left"
    )
    candidates = materialize(with_counts.where(can_meet_threshold(lit(0))))
    min_sizes = materialize(
        candidates.groupBy("bucket").agg(F.min("n_shingles").alias("shortest"))
    )
    candidates = skew_join(candidates, min_sizes, "bucket").where(
        can_meet_threshold(col("shortest"))
    )
    return materialize(
        members.where(~is_large_bucket).union(candidates.select(members.columns))
    )


def _count_private_shingles(
    member_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a lower bound on the number of ``private`` shingles per ``doc_id``.

    Texts are partitioned and sorted by ``block``, so similar ones share a slice regardless of the
    task count. A shingle found in multiple components or many texts of a slice is treated as public
    and emitted once with a null ``doc_id``. This keeps most boilerplate out of the shuffle.
    """

    def emit_shingle_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            sets = similarity.shingle_sets(chunk["text"])
            docs = chunk.select(["doc_id", "component"])
            codes, uniques = pd.factorize(sets.values.view(np.int64))
            components = chunk["component"].to_numpy()[sets.owners]
            any_component = np.empty_like(uniques)
            any_component[codes] = components
            is_public = np.bincount(codes) > _LOW_DOC_FREQUENCY
            is_public[codes[components != any_component[codes]]] = True
            maybe_private = ~is_public[codes]
            owners = pa.array(sets.owners[maybe_private]), pa.nulls(
                is_public.sum(), pa.int64()
            )
            shingles = np.concatenate(
                [uniques[codes[maybe_private]], uniques[is_public]]
            )
            yield docs.take(pa.concat_arrays(owners)).append_column(
                "shingle", pa.array(shingles)
            )

    by_block = member_texts.repartitionByRange("block").sortWithinPartitions(
        "block", "doc_id"
    )
    shingle_owners = by_block.mapInArrow(
        emit_shingle_owners, "doc_id long, component long, shingle long"
    )
    window = Window.partitionBy("shingle")
    min_component = F.min("component").over(window)
    max_component = F.max("component").over(window)
    is_private = (min_component == max_component) & bool_and(
        col("doc_id").isNotNull()
    ).over(window)
    private_shingles = shingle_owners.withColumn("is_private", is_private).where(
        "is_private"
    )
    # Exclude ids with multiple texts, since it is unknown which text produced a bucket membership.
    counts = private_shingles.groupBy("doc_id").agg(count("*").alias("private"))
    return counts.join(
        member_texts.groupBy("doc_id").count().where("count = 1"), "doc_id", "left_semi"
    )


def _build_cross_block_batches(members: DataFrame) -> DataFrame:
    """Build one ``batch`` per block pair with documents that share a bucket but not a component.

    Blocks containing only the leader's component are never paired with each other, so comparing one
    outlier with a huge cluster takes linear work. A block contributes only the relevant documents,
    or all of its documents if enumerating them by bucket would cost more.
    """
    component_range = F.min("component").alias("low"), F.max("component").alias("high")
    bucket_blocks = members.groupBy("bucket", "leading_component", "block")
    bucket_blocks = materialize(
        bucket_blocks.agg(*component_range, count("*").alias("n"))
    )
    other_blocks = bucket_blocks.where(
        "low != leading_component OR high != leading_component"
    ).select("bucket", struct("block", "low", "high", "n").alias("other"))
    batch_id = xxhash64(least("block", "other.block"), greatest("block", "other.block"))
    block_pair = array(struct("block", "n"), struct("other.block", "other.n"))
    assignments = materialize(
        skew_join(bucket_blocks, other_blocks, "bucket", "inner")
        .where("low < other.high OR other.low < high")
        .select("bucket", batch_id.alias("batch"), inline(block_pair))
        .distinct()
    )

    docs = members.select("block", "doc_id", "component").distinct()
    member_counts = assignments.groupBy("block", "batch").agg(F.sum("n").alias("seats"))
    with_sizes = skew_join(
        member_counts, docs.groupBy("block").count(), "block", like=assignments
    )
    full_blocks = materialize(
        with_sizes.where("seats >= count").select("block", "batch")
    )
    partial_blocks = assignments.join(full_blocks, ["block", "batch"], "left_anti")
    batch_docs = union_all(
        skew_join(full_blocks, docs, "block", "inner"),
        skew_join(
            partial_blocks, members, ["block", "bucket"], "inner", like=assignments
        ),
    )
    return batch_docs.select("batch", "doc_id", "component")


def _verified_links(
    batches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges connecting the components of similar documents within each batch."""

    def find_edges(batch: pa.Table) -> pa.Table:
        sets = similarity.shingle_sets(batch["text"].combine_chunks())
        components, codes = np.unique(
            batch["component"].to_numpy(), return_inverse=True
        )
        parents = components[
            _merge_similar_components(sets, codes, similarity.min_percent)
        ]
        is_merged = parents != components
        return pa.table({"node": components[is_merged], "parent": parents[is_merged]})

    with_texts = skew_join(materialize(batches.distinct()), texts, "doc_id", "inner")
    return materialize(
        with_texts.groupBy("batch").applyInArrow(find_edges, EDGE_SCHEMA)
    )


def _merge_similar_components(
    sets: Lists, components: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge components with similar shingle sets and return the root of each component."""
    codes, uniques = pd.factorize(sets.values)
    shared = Lists(codes, sets.bounds).where(np.bincount(codes)[codes] > 1)
    union_find = DisjointSets(components.max() + 1)
    in_doc = np.zeros(len(uniques), bool)

    def filter_by_jaccard(
        doc: int, others: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        union = sets.counts[doc] + sets.counts[others] - overlap
        return others[100 * overlap >= min_percent * union]

    for doc in np.flatnonzero(shared.counts):
        roots = union_find.roots[components]
        unmerged = doc + np.flatnonzero(roots[doc:] != roots[doc])
        candidates = filter_by_jaccard(
            doc, unmerged, np.minimum(shared.counts[unmerged], shared.counts[doc])
        )
        if len(candidates):
            candidate_sets = shared.take(candidates)
            in_doc[shared[doc]] = True
            matches = filter_by_jaccard(
                doc, candidates, candidate_sets.sums(in_doc[candidate_sets.values])
            )
            in_doc[shared[doc]] = False
            union_find.union(components[doc], components[matches])
    return union_find.roots
