import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pitlens.llm.batches import iter_slices
from pitlens.llm.words import Words

TEXTS = st.lists(st.none() | st.text("ab é\n\0\x1f", max_size=40), max_size=8)


@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.between_spaces(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    tokens = words.strings().to_pylist()
    hashes = words.hashes()
    assert tokens == sum(expected, [])
    assert hashes.counts.tolist() == list(map(len, expected))
    assert (
        len(set(tokens))
        == len(set(hashes.values))
        == len(set(zip(tokens, hashes.values)))
    )


@given(TEXTS)
def test_shingles_are_independent_of_other_rows_in_batch(texts):
    def compute_shingles(batch):
        return (
            Words.between_spaces(pa.array(batch, pa.string()))
            .hashes()
            .shingles(3)
            .distinct()
        )

    batch_shingles = compute_shingles(texts)
    for row, text in enumerate(texts):
        words = (text or "").encode().split()
        assert len(batch_shingles[row]) == (
            len(set(zip(words, words[1:], words[2:]))) or bool(words)
        )
        assert np.array_equal(batch_shingles[row], compute_shingles([text])[0])


def test_normalization_ignores_case_and_punctuation():
    hashes = Words.folded(pa.array(["Straße—«Été», x2", "STRASSE été X2!"])).hashes()
    assert np.array_equal(hashes[0], hashes[1]) and len(hashes[0]) == 3


def test_slices_cover_all_rows_and_stay_bounded_with_oversized_text():
    texts = pa.array(["x" * 744] * 6 + ["y" * 50_000, None] + ["x" * 744] * 6)
    slices = list(iter_slices(texts, 3000))
    assert [row for part in slices for row in range(len(texts))[part]] == list(
        range(len(texts))
    )
    assert max(part.stop - part.start for part in slices) <= 4
