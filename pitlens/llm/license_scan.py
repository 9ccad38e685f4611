"""Detect the license that applies to each file in a directory tree.

Headers and license files are matched to templates by cosine similarity of sparse TF-IDF vectors. A
file without its own notice inherits from the nearest ancestor directory with a license file.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    nvl,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from pitlens.llm.arrays import Lists
from pitlens.llm.batches import map_texts, make_struct_array
from pitlens.llm.columns import expand_struct
from pitlens.llm.license_templates import LICENSES, License
from pitlens.llm.words import Words
from pitlens.operators.skew import skew_join
from pitlens.storage import materialize

# SPDX value for a license that could not be identified.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)^(\w+-)?((un)?licen[cs]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser))?$"
)
_WORDLESS_LINE = re.compile(r"\n[^\w\n]*+(?=\n)")
_SENTENCE_END = re.compile(r"(?<!\bv)[.:](?=\s)")
_LONG_WORD_LENGTH = 6
_MATCH_SCHEMA = "license string, category string, similarity double"

# A unigram or bigram, represented as a tuple of word hashes.
Term = tuple[int, ...]


class TemplateIndex:
    """Inverted index of license templates as normalized unigram and bigram TF-IDF vectors.

    Args:
        min_cosine: minimum cosine similarity for a passage to match a template. The passage must
            also contain a distinctive bigram, i.e. a template bigram that includes a long word.
            This prevents false positives from "of the" or from a single word like the German "mit".
    """

    def __init__(self, licenses: Sequence[License] = LICENSES, min_cosine: float = 0.6):
        self._min_cosine = min_cosine
        spdx_tags = [(lic, f"SPDX-License-Identifier: {lic.name}") for lic in licenses]
        self._licenses, texts = zip(
            *spdx_tags, *((lic, t) for lic in licenses for t in lic.templates)
        )
        words = Words.folded(pa.array(texts))
        hashes = words.hashes()
        term_counts = [_count_terms(hashes[idx]) for idx in range(len(texts))]

        # Document frequency is counted per license, regardless of how many templates each one has.
        occurrences = {
            (term, lic.name)
            for lic, terms in zip(self._licenses, term_counts)
            for term in terms
        }
        doc_freq = Counter(term for term, _ in occurrences)
        self._rarity = {
            term: math.log(1 + len(licenses) / n) for term, n in doc_freq.items()
        }
        self._unknown_rarity = math.log(1 + len(licenses))

        self._postings = defaultdict(list)
        for idx, vector in enumerate(map(self._vector, term_counts)):
            for term, weight in vector.items():
                self._postings[term].append((idx, weight))

        bigrams = hashes.shingles(2)
        lengths = Lists(words.stops - words.starts, words.bounds)
        distinctive_bigrams = []
        for idx in range(len(texts)):
            is_long = lengths[idx] >= min(lengths[idx].max(), _LONG_WORD_LENGTH)
            has_long_word = (
                np.convolve(is_long, [1, 1], "valid")[: bigrams.counts[idx]] > 0
            )
            distinctive_bigrams.append(bigrams[idx][has_long_word])
        self._telling_pairs = pd.Index(np.concatenate(distinctive_bigrams)).unique()

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``license``, ``category`` and ``similarity`` for each text.

        All fields are null if no template matches.
        """
        names, categories, similarities = ([None] * len(texts) for _ in range(3))
        for row, matches in self._matches(texts).items():
            superseded = {lic.extends for lic in matches}
            candidates = [lic for lic in matches if lic.name not in superseded]
            best = max(candidates, key=lambda lic: (not lic.fallback, matches[lic]))
            names[row], categories[row], similarities[row] = (
                best.name,
                best.category,
                matches[best],
            )
        return make_struct_array(
            license=pa.array(names, pa.string()),
            category=pa.array(categories, pa.string()),
            similarity=pa.array(similarities, pa.float64()),
        )

    def _matches(self, texts: pa.Array) -> dict[int, dict[License, float]]:
        """Map each row to its passages' best-matching licenses and their highest similarity."""
        rows = self._worth_comparing(Words.folded(texts).hashes())
        passages = [
            (row, passage)
            for row in rows
            for passage in _split_passages(texts[row].as_py())
        ]
        word_hashes = Words.folded(
            pa.array([passage for _, passage in passages], pa.string())
        ).hashes()
        matches = defaultdict(dict)
        for idx in self._worth_comparing(word_hashes):
            best_license, cosine = self._closest(word_hashes[idx])
            if cosine >= self._min_cosine:
                row_matches = matches[passages[idx][0]]
                row_matches[best_license] = max(
                    row_matches.get(best_license, 0.0), cosine
                )
        return matches

    def _closest(self, word_hashes: np.ndarray) -> tuple[License, float]:
        cosines: Counter[int] = Counter()
        for term, weight in self._vector(_count_terms(word_hashes)).items():
            for template_idx, template_weight in self._postings.get(term, ()):
                cosines[template_idx] += weight * template_weight
        [(template_idx, cosine)] = cosines.most_common(1)
        return self._licenses[template_idx], round(cosine, 9)

    def _worth_comparing(self, word_hashes: Lists) -> np.ndarray:
        """Return the indices of the word lists that contain a distinctive bigram."""
        bigrams = word_hashes.shingles(2)
        is_distinctive = self._telling_pairs.get_indexer(bigrams.values) >= 0
        return np.flatnonzero(bigrams.where(is_distinctive).counts)

    def _vector(self, term_counts: Counter[Term]) -> dict[Term, float]:
        weights = {
            term: (1 + math.log(count)) * self._rarity.get(term, self._unknown_rarity)
            for term, count in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _count_terms(hashes: np.ndarray) -> Counter[Term]:
    words = hashes.tolist()
    return Counter([*zip(words), *pairwise(words)])


def _split_passages(text: str) -> list[str]:
    """Split the full text into distinct paragraphs, sentences and lines; any may be a notice."""
    passages = []
    for paragraph in _WORDLESS_LINE.split(text):
        passages += [paragraph, *_SENTENCE_END.split(paragraph), *paragraph.split("\n")]
    return list(dict.fromkeys(passages))


def scan_licenses(
    files: DataFrame, template_index: TemplateIndex | None = None
) -> DataFrame:
    """Return the ``doc_id``, ``path`` and effective license of every file.

    ``files`` must have ``doc_id``, ``path`` and ``text``; other columns are ignored. Paths are
    separated by ``/`` and should start with the repository. Output columns:

    - ``license``, ``category`` and ``similarity``: the best match anywhere in the declaring file,
      with ties going to the earlier match. All are null if no license applies.
    - ``origin``: ``license_file`` or ``header`` if declared in the file itself, else ``inherited``.
    - ``declared_in``: the path of the declaring file.

    An unmatched license file, including a null or empty one, is ``NOASSERTION`` and overrides
    licenses in parent directories. If a directory has several license files, the best match is
    used, with ties broken by path. A file with a null path inherits nothing. Duplicate rows each
    get the same result.
    """
    scanned = materialize(
        _detect_file_licenses(files, template_index or TemplateIndex())
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
    )
    joined = skew_join(
        scanned, materialize(_resolve_folder_licenses(scanned)), "folder"
    )
    return joined.withColumn("claim", coalesce("own", "inherited")).select(
        "doc_id", "path", "claim.*", origin.alias("origin")
    )


def _detect_file_licenses(files: DataFrame, template_index: TemplateIndex) -> DataFrame:
    """Return each file's ``folder``, ``is_license_file`` flag and ``own`` license declaration."""
    segments = F.filter(split("path", "/"), lambda segment: ~segment.isin("", "."))
    folder = array_join(F.slice(segments, 1, greatest(size(segments) - 1, lit(0))), "/")
    is_license_file = try_element_at(segments, lit(-1)).rlike(_LICENSE_FILE)
    license_name = coalesce("license", when(is_license_file, UNKNOWN_LICENSE))
    declared_in = col("path").alias("declared_in")
    declaration = struct(
        license_name.alias("license"), "category", "similarity", declared_in
    )
    match = map_texts("text", template_index.identify, _MATCH_SCHEMA)
    return expand_struct(files.select("doc_id", "path", "text"), match).select(
        "doc_id",
        "path",
        folder.alias("folder"),
        is_license_file.alias("is_license_file"),
        when(license_name.isNotNull(), declaration).alias("own"),
    )


def _resolve_folder_licenses(scanned: DataFrame) -> DataFrame:
    """Resolve each ``folder`` to the nearest license file's declaration, in it or an ancestor."""
    sort_key = struct(-nvl(col("own.similarity"), lit(0.0)), "path", "own.license")
    declarations = materialize(
        scanned.where("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(min_by("own", sort_key).alias("claim"))
    )
    ancestors = materialize(scanned.select("folder").distinct()).select(
        "folder", posexplode(_ancestor_paths(col("folder"))).alias("depth", "ancestor")
    )
    ancestor_licenses = skew_join(ancestors, declarations, "ancestor", "inner")
    return ancestor_licenses.groupBy("folder").agg(
        max_by("claim", "depth").alias("inherited")
    )


def _ancestor_paths(folder: Column) -> Column:
    """Return every path from the root (an empty string) down to and including ``folder``."""
    depths = sequence(lit(0), size(split(folder, "/")))
    return transform(
        depths, lambda n: call_function("substring_index", folder, lit("/"), n)
    )
