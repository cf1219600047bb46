"""Exact BPE tokenization of long words by merging the encodings of short windows.

For any merge ranks, a token sequence is the encoding of its bytes if and only if every adjacent
pair is the encoding of its own bytes: the first merge across a boundary would also happen for that
pair in isolation. So if the encodings of two *segments* of a word share a token at the same
position, the first segment's tokens up to that token, followed by the second's from that token on,
are the encoding of the combined segment.

Overlapping windows nearly always share such a token. When they do not, as in a run of one repeated
letter, the left segment is extended one window at a time. A run needs only a few distinct windows.
"""

from bisect import bisect_left
from collections.abc import Callable

WINDOW_BYTES = 64

# The start offset of each token in a segment, followed by the end offset of the last token.
TokenBoundaries = list[int]


def split_long_words(
    words: list[bytes],
    encode: Callable[[list[bytes]], list[TokenBoundaries]],
    window_bytes: int,
) -> list[TokenBoundaries]:
    """Return each word's token boundaries, calling ``encode`` to tokenize batches of windows."""
    cache = _WindowCache(window_bytes)
    overlap = window_bytes // 4
    starts = [
        range(0, max(len(word) - overlap, 1), window_bytes - overlap) for word in words
    ]
    for word, offsets in zip(words, starts):
        cache.wanted.update(word[offset : offset + window_bytes] for offset in offsets)
    cache.learn(encode)
    segments = [
        [cache.cuts(word, offset, offset + window_bytes) for offset in offsets]
        for word, offsets in zip(words, starts)
    ]
    while True:
        segments = [
            cache.join(word, word_segments)
            for word, word_segments in zip(words, segments)
        ]
        if not cache.wanted:
            return [boundaries for [boundaries] in segments]
        cache.learn(encode)


class _WindowCache:
    """Cache of encoded windows. Cache misses are collected in ``wanted`` for the next batch."""

    def __init__(self, window_bytes: int) -> None:
        self._step = window_bytes
        self._known: dict[bytes, TokenBoundaries] = {}
        self.wanted: set[bytes] = set()

    def learn(self, encode: Callable[[list[bytes]], list[TokenBoundaries]]) -> None:
        pending, self.wanted = list(self.wanted), set()
        self._known.update(zip(pending, encode(pending)))

    def cuts(self, word: bytes, start: int, end: int) -> TokenBoundaries | None:
        """Return a window's token boundaries within its word, or queue it and return None."""
        if (window := word[start:end]) in self._known:
            return [start + boundary for boundary in self._known[window]]
        self.wanted.add(window)
        return None

    def join(
        self, word: bytes, segments: list[TokenBoundaries]
    ) -> list[TokenBoundaries]:
        """Merge segments from left to right as far as the cached windows allow."""
        merged = segments[:1]
        for segment in segments[1:]:
            if not self._absorb(word, merged[-1], segment):
                merged.append(segment)
        return merged

    def _absorb(
        self, word: bytes, left: TokenBoundaries, right: TokenBoundaries
    ) -> bool:
        while left[-1] < right[-1]:
            search_start = bisect_left(left, max(right[0], left[-1] - 2 * self._step))
            for i in range(search_start, len(left) - 1):
                j = bisect_left(right, left[i])
                if left[i : i + 2] == right[j : j + 2]:
                    left[i:] = right[j:]
                    return True
            if not self._extend(word, left):
                return False
        return True

    def _extend(self, word: bytes, segment: TokenBoundaries) -> bool:
        """Re-encode trailing tokens with more bytes, backtracking until the first is unchanged."""
        lookback = 2
        while True:
            anchor = max(len(segment) - 1 - lookback, 0)
            if not (
                boundaries := self.cuts(word, segment[anchor], segment[-1] + self._step)
            ):
                return False
            if anchor == 0 or boundaries[1] == segment[anchor + 1]:
                segment[anchor:] = boundaries
                return True
            lookback *= 2
