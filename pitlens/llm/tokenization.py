"""Tokenization and detokenization with a SentencePiece vocabulary."""

import os
from array import array
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from pitlens.llm.arrays import Lists, counts_to_offsets
from pitlens.llm.batches import (
    SMALL_BATCH_BYTES,
    limit_arrow_batch_bytes,
    map_texts,
    make_struct_array,
)
from pitlens.llm.columns import expand_struct
from pitlens.llm.viterbi import StreamingViterbi

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_SEGMENT_CACHE_SIZE = 2**19
_MAX_CACHED_SEGMENT_LENGTH = 64

# Each distinct segment of a slice is looked up once, so larger slices save work.
_SLICE_BYTES = 2**21


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a SentencePiece model, with space markers replaced by literal spaces.

    Attributes:
        ids, scores: the token id and score of each regular piece.
        byte_ids: the byte-fallback token ids, used for out-of-vocabulary characters.
        surfaces: the decoded bytes of each token id. Empty for control tokens.
        prefix: the string prepended to each text so its first word is tokenized like any other.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    surfaces: list[bytes]
    prefix: str
    is_bpe: bool


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a model's vocabulary on the driver, by default from ``$TOKENIZER_DIR``.

    Raises:
        ValueError: if the model is lossy because it normalises text or lacks byte fallback.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    ids, byte_ids, surfaces = {}, {}, []
    for token_id in range(model.get_piece_size()):
        piece = model.id_to_piece(token_id).replace(_SPACE_MARK, " ")
        if model.is_byte(token_id):
            surfaces.append(bytes.fromhex(piece[3:5]))
            byte_ids[surfaces[-1][0]] = token_id
        elif (
            model.is_control(token_id)
            or model.is_unknown(token_id)
            or model.is_unused(token_id)
        ):
            surfaces.append(model.decode([token_id]).encode())
        else:
            surfaces.append(piece.encode())
            ids[piece] = token_id

    probe_text = "A  \N{LATIN SMALL LIGATURE FI}\t"
    if len(byte_ids) < 256 or model.decode(model.encode(probe_text)) != probe_text:
        raise ValueError(f"{path} is not a lossless model")
    scores = {piece: model.get_score(token_id) for piece, token_id in ids.items()}
    prefix = " " if model.normalize("a").startswith(_SPACE_MARK) else ""
    # A BPE model scores its pieces by rank, and a unigram model by log probability.
    is_bpe = all(score.is_integer() for score in scores.values())
    return Vocabulary(ids, scores, byte_ids, surfaces, prefix, is_bpe)


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Tokenize each row's full ``text``, adding ``token_ids`` and ``n_tokens`` columns.

    With ``verify``, also add ``round_trips``, which is true if the ids decode to the original text.
    Columns with the same names are overwritten. An empty text has no ids; a null text has null
    ids and zero tokens, and passes the round-trip check.

    The ids match the SentencePiece library's, except that a literal U+2581 is encoded as bytes,
    whereas the library converts it to a space.
    """
    limit_arrow_batch_bytes(SMALL_BATCH_BYTES)
    codec = Codec(vocabulary)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        fields = {"token_ids": ids, "n_tokens": Lists.of_arrow(ids).counts}
        if verify:
            fields["round_trips"] = pc.equal(codec.decode(ids), texts).fill_null(True)
        return make_struct_array(**fields)

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trips boolean" if verify else ""
    )
    return expand_struct(docs, map_texts("text", tokenize_batch, schema, _SLICE_BYTES))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting any existing one.

    A null array decodes to null. Control ids, null elements and out-of-range ids are skipped, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    limit_arrow_batch_bytes(SMALL_BATCH_BYTES)
    return encoded.withColumn(
        "text", arrow_udf(Codec(vocabulary).decode, "string")("token_ids")
    )


class Codec:
    """Encodes and decodes Arrow columns. Lookup tables and caches are built lazily where used.

    If a byte pair occurs in no piece, every segmentation has a boundary between the two. Splitting
    there yields segments, mostly words, that can be encoded independently and cached.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        prefix, empty = (
            pa.scalar(value, texts.type) for value in (self._vocabulary.prefix, "")
        )
        prefixed = pc.binary_join_element_wise(prefix, texts, empty)
        text_bytes = Lists.of_utf8(pc.if_else(pc.equal(texts, empty), empty, prefixed))
        data = text_bytes.values

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._always_apart[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_bytes.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pc.dictionary_encode(Lists(data, boundaries).to_strings())

        if len(self._remembered) > _SEGMENT_CACHE_SIZE:
            self._remembered.clear()
        packed = [
            self._remembered.get(segment) or self._packed_ids(segment)
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        ids_by_segment = Lists(
            np.frombuffer(b"".join(packed), np.int32), counts_to_offsets(counts)
        )
        ids = ids_by_segment.take(segments.indices.to_numpy())
        ids_by_text = Lists(
            ids.values, ids.bounds[np.searchsorted(boundaries, text_bytes.bounds)]
        )
        return ids_by_text.to_arrow(texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = Lists.of_arrow(id_lists, if_null=-1)
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._surfaces)))
        pieces = self._surfaces.take(ids.values)
        data = pieces.values.tobytes()
        prefix = self._vocabulary.prefix
        texts = [
            data[start:stop].decode(errors="replace").removeprefix(prefix)
            for start, stop in pairwise(pieces.bounds[ids.bounds].tolist())
        ]
        return pa.array(texts, pa.string(), mask=np.array(id_lists.is_null()))

    def _packed_ids(self, segment: str) -> bytes:
        piece_ids = self._vocabulary.ids
        byte_ids = self._vocabulary.byte_ids
        token_ids = array("i")
        for in_vocabulary, characters in groupby(segment, piece_ids.__contains__):
            if in_vocabulary:
                token_ids.extend(map(piece_ids.get, self._viterbi.pieces(characters)))
            else:
                token_ids.extend(
                    byte_ids[byte] for byte in "".join(characters).encode()
                )
        packed = token_ids.tobytes()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self._remembered[segment] = packed
        return packed

    @cached_property
    def _viterbi(self) -> StreamingViterbi:
        return StreamingViterbi(self._vocabulary.scores, self._vocabulary.is_bpe)

    @cached_property
    def _surfaces(self) -> Lists:
        surfaces = self._vocabulary.surfaces
        return Lists(
            np.frombuffer(b"".join(surfaces), np.uint8),
            counts_to_offsets([*map(len, surfaces)]),
        )

    @cached_property
    def _always_apart(self) -> np.ndarray:
        """Lookup table of the byte pairs that never occur inside a piece or a UTF-8 character."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in self._vocabulary.ids for pair in pairwise(piece.encode())
        }:
            can_split[pair] = False
        return can_split.ravel()
