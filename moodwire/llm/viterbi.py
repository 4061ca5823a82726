"""Streaming Viterbi search for the best segmentation of a text into vocabulary pieces."""

import math
from collections.abc import Callable, Hashable, Iterator, Mapping

# Sentinel for the start of the text and for out-of-vocabulary characters.
NO_PIECE = ""
# Penalty for an unknown character, relative to the lowest-scoring piece of a unigram model.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 1_000_000


class _LazyDict(dict):
    """A dictionary that computes and caches each value on first access."""

    def __init__(self, compute: Callable):
        self.compute = compute

    def __missing__(self, key: Hashable):
        self[key] = value = self.compute(key)
        return value


class Segmenter:
    """Finds the sequence of pieces with the highest total weight.

    In a unigram model, a piece's weight is its score. With ``merges`` (BPE), scores only set merge
    priority, and a sequence is the BPE encoding if and only if re-encoding each adjacent pair
    returns that pair. Such transitions get weight 0 and all others negative infinity, so the same
    search finds the BPE encoding without buffering the whole text.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self.scores, self.merges = scores, merges
        self.max_length = max(map(len, scores))
        self._unknown_weight = 0.0 if merges else min(scores.values()) - UNKNOWN_PENALTY
        self._prefixes = {piece[:n] for piece in scores for n in range(len(piece) + 1)}
        self._weights = _LazyDict(
            lambda piece: _LazyDict(lambda prev_piece: self._weigh(prev_piece, piece))
        )
        self._states = _LazyDict(self._state)
        self._n_pairs = 0

    def stream(self, text: str) -> Iterator[list[str]]:
        """Yield the best pieces as they are finalized; each unknown character is its own piece.

        ``pieces[i]`` is the last piece on the best path to the buffer's i-th boundary and serves as
        a backpointer. Only boundaries that start a partially matched piece, at most ``max_length``
        back, can be extended. The prefix shared by their paths is final and is flushed.
        """
        pieces = [NO_PIECE]
        path_scores = [0.0]
        n_emitted = 0
        prefix_length, _, transitions = self._states[""]
        for chunk_start in range(0, len(text), self.max_length):
            for character in text[chunk_start : chunk_start + self.max_length]:
                prefix_length, candidates, transitions = transitions[character]
                best_score = -math.inf
                for length, piece, transition_weights in candidates:
                    score = path_scores[-length] + transition_weights[pieces[-length]]
                    if score > best_score:
                        best_score, best_piece = score, piece
                        if self.merges:
                            break
                pieces.append(best_piece)
                path_scores.append(best_score)
            is_last = chunk_start + self.max_length >= len(text)
            if convergence_point := _find_convergence_point(
                pieces, 0 if is_last else prefix_length
            ):
                yield _path(
                    pieces,
                    convergence_point,
                    text[n_emitted : n_emitted + convergence_point],
                )
                del pieces[:convergence_point], path_scores[:convergence_point]
                n_emitted += convergence_point

    def _state(self, prefix: str) -> tuple[int, list, _LazyDict]:
        """Build the automaton state for ``prefix``, the longest input suffix that starts a piece.

        Return its length, the pieces that end here (longest first) and the state transitions.
        """

        def get_next_state(character: str) -> tuple[int, list, _LazyDict]:
            suffix = prefix + character
            while len(suffix) > 1 and suffix not in self._prefixes:
                suffix = suffix[1:]
            return self._states[suffix]

        suffix_pieces = [
            prefix[n:] for n in range(len(prefix)) if prefix[n:] in self.scores
        ]
        if prefix[-1:] not in self.scores:
            suffix_pieces.append(NO_PIECE)
        candidates = [
            (len(piece) or 1, piece, self._weights[piece]) for piece in suffix_pieces
        ]
        return len(prefix), candidates, _LazyDict(get_next_state)

    def _weigh(self, prev_piece: str, piece: str) -> float:
        self._n_pairs += 1
        if self._n_pairs % MAX_CACHED_PAIRS == 0:
            for cached_weights in self._weights.values():
                cached_weights.clear()
        if piece == NO_PIECE:
            return self._unknown_weight
        if not self.merges:
            return self.scores[piece]
        is_valid_pair = self._merge(prev_piece + piece) == (
            [prev_piece, piece] if prev_piece else [piece]
        )
        return 0.0 if is_valid_pair else -math.inf

    def _merge(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        parts, get_score = list(text), self.scores.get
        pair_scores = [get_score(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        while pair_scores and (best_score := max(pair_scores)) > -math.inf:
            merge_index = pair_scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
            del pair_scores[merge_index]
            for left in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(pair_scores))
            ):
                pair_scores[left] = get_score(parts[left] + parts[left + 1], -math.inf)
        return parts


def _find_convergence_point(pieces: list[str], prefix_length: int) -> int:
    """Return the last boundary on all best paths to the final ``prefix_length + 1`` boundaries."""
    heads = set(range(len(pieces) - 1 - prefix_length, len(pieces)))
    while len(heads) > 1:
        heads.remove(last := max(heads))
        heads.add(last - (len(pieces[last]) or 1))
    return heads.pop()


def _path(pieces: list[str], end: int, text: str) -> list[str]:
    path = []
    while end:
        path.append(pieces[end] or text[end - 1])
        end -= len(path[-1])
    return path[::-1]
