import os
from functools import cache
from itertools import count, cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pitlens.llm import jobs
from pitlens.llm.tokenization import (
    DEFAULT_MODEL,
    Codec,
    decode,
    encode,
    load_vocabulary,
)
from pitlens.llm.viterbi import StreamingViterbi
from tests.llm.texts import EDGE_CASE_TEXTS, query_corpus, generate_text
from tests.support.compare import values


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@given(
    st.dictionaries(st.text("abc", min_size=1, max_size=4), st.integers(-9, -1)),
    st.text("abc", max_size=80),
)
def test_unigram_viterbi_finds_optimal_segmentation(piece_scores, text):
    scores = dict.fromkeys("abc", -5) | piece_scores

    @cache
    def compute_best_score(suffix: str) -> int:
        prefixes = (piece for piece in scores if suffix.startswith(piece))
        return max(
            (
                scores[piece] + compute_best_score(suffix[len(piece) :])
                for piece in prefixes
            ),
            default=0,
        )

    pieces = list(StreamingViterbi(scores, is_bpe=False).pieces(text))
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == compute_best_score(text)


def test_streaming_viterbi_emits_pieces_with_bounded_lookahead(vocabulary):
    read_counter = count()
    infinite_stream = (
        character for character, _ in zip(cycle("internationalisation"), read_counter)
    )
    pieces = StreamingViterbi(vocabulary.scores, is_bpe=True).pieces(infinite_stream)
    emitted_chars = sum(map(len, islice(pieces, 5000)))
    assert next(read_counter) - emitted_chars <= 32


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁"))
        | st.text(" =-.aet\n")
    )
)
def test_codec_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_corpus_token_ids_match_sentencepiece(spark, small_corpus, library):
    docs = query_corpus(small_corpus, "FROM documents ORDER BY doc_id")
    expected_ids = library.encode([doc["text"] for doc in docs])
    expected = [
        (doc["doc_id"], ids, len(ids), True) for doc, ids in zip(docs, expected_ids)
    ]
    assert values(jobs.document_tokens(spark, small_corpus), "*") == expected


def test_edge_case_and_long_texts_round_trip(docs_of, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        "▁a ▁",
        "<s>",
        "<s>",
        "a" * 300_000,
        " " * 100_000,
        generate_text(50_000, "long"),
    ]
    encoded_df = encode(docs_of(texts, token_ids=texts), vocabulary)
    decoded_df = decode(encoded_df.drop("text"), vocabulary)
    assert values(decoded_df, "doc_id", "text") == list(enumerate(texts))
    assert values(
        encode(docs_of([None, ""]), vocabulary, verify=True).drop("text"), "*"
    ) == [
        (0, None, 0, True),
        (1, [], 0, True),
    ]
    assert decode(encode(docs_of([]), vocabulary), vocabulary).isEmpty()


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary, library):
    hello_ids = library.encode("Hello")
    partial_utf8_id = library.piece_to_id("<0xC3>")
    ids = [
        library.bos_id(),
        *hello_ids,
        None,
        -5,
        10**6,
        partial_utf8_id,
        library.eos_id(),
    ]
    df = spark.createDataFrame([(ids,)], "token_ids array<long>")
    assert values(decode(df, vocabulary), "text") == ["Hello�"]
