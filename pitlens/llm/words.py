"""Vectorised word splitting for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitlens.llm.arrays import Lists, counts_to_offsets, hash_spans

_BYTES = np.arange(256)


def byte_class(characters: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    return np.isin(_BYTES, list(characters.encode()))


_NOT_SPACE = ~byte_class(string.whitespace)
_LETTER = byte_class(string.ascii_letters) | (_BYTES >= 0x80)
_LETTER_OR_DIGIT = _LETTER | byte_class(string.digits)


class Words:
    """The words in a batch of texts, stored as byte spans. Null texts have no words.

    Attributes:
        texts: the bytes of each text.
        starts, stops: the byte offsets of each word in ``texts.values``.
        bounds: the index of each text's first word, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray):
        self.texts = Lists.of_utf8(texts)
        self._inside = is_word_byte[self.texts.values]
        continues_word = np.zeros(len(self._inside) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.texts.bounds] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.stops = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.texts.bounds)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace, without normalising the text."""
        return cls(texts, _NOT_SPACE)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Extract lowercased runs of letters and combining marks."""
        lowercased = pc.utf8_lower(texts)
        return cls(
            pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM]", " "), _LETTER
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Extract case-folded runs of letters, combining marks and digits."""
        uppercased = pc.replace_substring(pc.utf8_upper(texts), "ẞ", "SS")
        normalised = pc.replace_substring_regex(
            uppercased, r"[^\x00-\x7F\pL\pM\pN]", " "
        )
        return cls(normalised, _LETTER_OR_DIGIT)

    def hashes(self) -> Lists:
        """Return a 64-bit hash of each word, grouped by text."""
        return Lists(
            hash_spans(self.texts.values, self.starts, self.stops), self.bounds
        )

    def strings(self) -> pa.Array:
        """Return the words of all texts as a flat string array, in order."""
        word_bytes = Lists(
            self.texts.values[self._inside], counts_to_offsets(self.stops - self.starts)
        )
        return word_bytes.to_strings()
