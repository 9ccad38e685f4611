"""Streaming Viterbi segmentation of a text into the pieces of a SentencePiece vocabulary."""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise

# (score, last piece) of the best path to a boundary. The piece's length is the backpointer.
Step = tuple[float, str]

_UNREACHABLE: Step = (-math.inf, "")
_CACHE_SIZE = 2**18


class StreamingViterbi:
    """Finds the best path through the lattice of pieces while reading one character at a time.

    A future piece can start only at the last few boundaries, limited by the maximum piece length.
    Once the paths to all of them converge on one boundary, later input cannot change the pieces
    before it. Those pieces are emitted and dropped from the buffer.

    Unigram scores are log probabilities, and the best path maximises their sum. BPE scores are
    merge priorities, so their sum is meaningless. They instead define the valid transitions: two
    pieces may be adjacent only if running BPE on their concatenation yields the same two pieces.
    Exactly one path uses only valid transitions, and it matches running BPE on the whole text.
    """

    def __init__(self, scores: Mapping[str, float], is_bpe: bool):
        self._scores = scores
        self._prefixes = {
            piece[:length] for piece in scores for length in range(len(piece))
        } | {""}
        self._longest = max(map(len, scores), default=1)
        self._ending = lru_cache(_CACHE_SIZE)(self._pieces_ending)
        self._may_follow = (
            lru_cache(_CACHE_SIZE)(self._stay_apart) if is_bpe else lambda *_: True
        )

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces on the best path. Every character must itself be in the vocabulary."""
        match_suffixes = self._ending
        is_valid_transition = self._may_follow
        steps: list[Step] = [(0.0, "")]
        window, next_commit = "", self._longest
        for character in characters:
            window, candidates = match_suffixes(window + character)
            best = _UNREACHABLE
            for offset, piece, score in candidates:
                path_score, previous_piece = steps[offset]
                if path_score + score > best[0] and is_valid_transition(
                    previous_piece, piece
                ):
                    best = (path_score + score, piece)
            steps.append(best)

            if len(steps) > next_commit:
                convergence_point = _find_convergence_point(steps, len(window) + 1)
                yield from _backtrack(steps, convergence_point)
                del steps[:convergence_point]
                # Back off exponentially while the paths have not converged.
                next_commit = max(2 * len(steps), self._longest)
        yield from _backtrack(steps, len(steps) - 1)

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple[int, str, float]]]:
        """Return the longest suffix that can extend to a piece, and all pieces that end ``text``."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        pieces = [
            (-len(suffix), suffix, self._scores[suffix])
            for suffix in suffixes
            if suffix in self._scores
        ]
        return next(suffix for suffix in suffixes if suffix in self._prefixes), pieces

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to ``left + right`` yields exactly those two pieces."""
        symbols = list(left + right)
        while len(symbols) > 1:
            priorities = [
                self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            merge_index = priorities.index(max_priority)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == ([left, right] if left else [right])


def _find_convergence_point(steps: list[Step], num_survivors: int) -> int:
    """Return the latest boundary shared by the paths to the last ``num_survivors`` boundaries."""
    heads = set(range(len(steps) - num_survivors, len(steps)))
    while len(heads) > 1:
        heads.remove(latest := max(heads))
        heads.add(latest - len(steps[latest][1]))
    return heads.pop()


def _backtrack(steps: list[Step], boundary: int) -> list[str]:
    pieces = []
    while boundary:
        pieces.append(steps[boundary][1])
        boundary -= len(pieces[-1])
    return pieces[::-1]
