"""Sums over all ways to cut words into vocabulary pieces, for many words at once.

Words lie one after another in a single array of characters, each behind a mark for its start. No piece holds that mark
after its first character, so no arc crosses from one word to the next. All arcs are found by extending every position a
character at a time while some piece still starts that way; the forward and backward recursions then advance one
character in all words together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

START = "▁"  # stands for the space before a word in the vocabulary
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Characters handled together; a longer word is handled alone.
CHARS_AT_ONCE = 100_000


def spelled(code: int) -> list[str]:
    """The byte pieces of a character; a word's own start mark is held as character 0."""
    return [f"<0x{b:02X}>" for b in (chr(code) if code else START).encode("utf-8", "surrogatepass")]


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)


def log_sum(terms: np.ndarray) -> np.ndarray:
    """Logarithm of each row's summed exponentials; every row has a finite term."""
    top = terms.max(axis=1)
    return top + np.log(np.exp(terms - top[:, None]).sum(axis=1))


class Lattice:
    """All segmentations of words under given piece scores (natural logarithms)."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.names = [p for p in scores if not p.startswith("<0x")]
        self.values = np.array([scores[p] for p in self.names])
        self.longest = max(map(len, self.names))
        pieces: dict[int, int] = {}  # hash of each piece, and of each start of one (-1)
        for number, piece in enumerate(self.names):
            value = 0
            for at, code in enumerate(codes(piece).tolist(), 1):
                value = (value + code + 1) * int(MULTIPLIER) & 0xFFFFFFFFFFFFFFFF
                if at == len(piece):
                    pieces[value] = number
                else:
                    pieces.setdefault(value, -1)
        self.hashes = np.array(sorted(pieces), np.uint64)
        self.numbers = np.array([pieces[h] for h in self.hashes.tolist()], np.int64)

    def groups(self, words: list[str]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Runs of words as one array of characters, with the edges of each word in it."""
        lengths = np.array([len(w) + 1 for w in words])
        first = 0
        while first < len(words):
            ends = np.cumsum(lengths[first:first + CHARS_AT_ONCE])
            last = first + max(1, int(np.searchsorted(ends, CHARS_AT_ONCE, "right")))
            text = "".join([START + w.replace(START, "\0") for w in words[first:last]])
            yield slice(first, last), codes(text), np.concatenate([[0], ends[:last - first]])
            first = last

    def arcs(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scores of the arcs from each position, by length less one; then every arc's piece, position and length less one.

        A character that is no piece itself is one arc, scored as its bytes.
        """
        scores = np.full((len(text), self.longest), -np.inf)
        at, value = np.arange(len(text)), np.zeros(len(text), np.uint64)
        found, places, extents, width = [], [], [], 1
        for more in range(self.longest):
            inside = at + more < len(text)
            at, value = at[inside], value[inside]
            value = (value + text[at + more] + np.uint64(1)) * MULTIPLIER
            slot = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            known = self.hashes[slot] == value
            at, value, number = at[known], value[known], self.numbers[slot[known]]
            whole = number >= 0
            scores[at[whole], more] = self.values[number[whole]]
            found.append(number[whole])
            places.append(at[whole])
            extents.append(np.full(len(places[-1]), more))
            if len(places[-1]):
                width = more + 1
        odd = np.flatnonzero(np.isneginf(scores[:, 0]))
        letters, which = np.unique(text[odd], return_inverse=True)
        spelling = np.array([sum(self.scores[b] for b in spelled(int(c))) for c in letters])
        scores[odd, 0] = spelling[which] if len(odd) else 0.0
        return scores[:, :width], np.concatenate(found), np.concatenate(places), np.concatenate(extents)

    def walk(self, arcs: np.ndarray, edges: np.ndarray, step: int) -> np.ndarray:
        """Log sums of all paths from a word's edge past each character: forwards (1) or backwards (-1).

        ``arcs`` holds, for each character, the arcs that end there in the direction of the walk.
        """
        sums = np.empty(len(arcs))
        lengths = np.diff(edges)
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        first = (edges[:-1] if step > 0 else edges[1:] - 1)[order]
        recent = np.full((len(order), arcs.shape[1]), -np.inf)  # sums before the last characters, newest first
        recent[:, 0] = 0.0
        going = len(order)
        for at in range(int(lengths[0]) if going else 0):
            while lengths[going - 1] <= at:
                going -= 1
            here = first[:going] + step * at
            recent = recent[:going]
            new = log_sum(arcs[here] + recent)
            sums[here] = new
            recent = np.concatenate([new[:, None], recent[:, :-1]], axis=1)
        return sums

    def ending(self, starting: np.ndarray) -> np.ndarray:
        """The same arcs by the character they end at."""
        ending = np.full_like(starting, -np.inf)
        for more in range(starting.shape[1]):
            ending[more:, more] = starting[:len(starting) - more, more]
        return ending

    def log_probabilities(self, words: list[str]) -> np.ndarray:
        """Log of each word's summed probability over all its segmentations."""
        result = np.empty(len(words))
        for rows, text, edges in self.groups(words):
            result[rows] = self.walk(self.ending(self.arcs(text)[0]), edges, 1)[edges[1:] - 1]
        return result

    def expected_pieces(self, words: list[str], times: np.ndarray | None = None) -> dict[str, float]:
        """Expected number of each piece in the words, each of which counts ``times`` or once."""
        counts = np.zeros(len(self.names))
        letters: dict[str, float] = {}
        times = np.ones(len(words)) if times is None else times
        for rows, text, edges in self.groups(words):
            weight = np.repeat(times[rows], np.diff(edges))
            starting, numbers, at, more = self.arcs(text)
            before = np.concatenate([[0.0], self.walk(self.ending(starting), edges, 1)])
            after = np.concatenate([self.walk(starting, edges, -1), [0.0]])
            totals = np.repeat(before[edges[1:]], np.diff(edges))
            before[edges[:-1]] = 0.0
            after_word = after.copy()
            after_word[edges[1:]] = 0.0
            # An arc that ends a word has nothing after it; one inside is followed by the rest of the word.
            share = np.exp(before[at] + starting[at, more] + after_word[at + more + 1] - totals[at]) * weight[at]
            counts += np.bincount(numbers, share, len(counts))
            odd = np.ones(len(text), bool)
            odd[at[more == 0]] = False
            odd = np.flatnonzero(odd)
            share = np.exp(before[odd] + starting[odd, 0] + after_word[odd + 1] - totals[odd]) * weight[odd]
            codes_found, which = np.unique(text[odd], return_inverse=True)
            for code, times in zip(codes_found.tolist(), np.bincount(which, share, len(codes_found)).tolist()):
                for part in spelled(code):
                    letters[part] = letters.get(part, 0.0) + times
        return {p: c for p, c in zip(self.names, counts.tolist()) if c} | letters
