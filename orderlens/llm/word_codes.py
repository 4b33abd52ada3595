"""Words as bits: frequent words by a code of their own, all others by their letters.

Each bit comes with the contexts that may predict it. A frequent word's bits
are predicted from the words before it, a letter's from the letters before it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np

from orderlens.llm.bit_mixing import FACTOR, PLACES, STEP, slots_of

# A word's contexts: none, the latest very frequent word, the two latest of these, and the word before.
WORD_CONTEXTS, WORD_SLOT_BITS = 4, 21
VERY_FREQUENT = 300
# A letter's contexts: so many bytes before it; None is the word so far.
LETTER_CONTEXTS, LETTER_SLOT_BITS = (2, 3, 4, None), 20
_SPACE = 0x20  # ends a spelled word; no word holds a space
_PIECE = 20_000  # words whose bits are handled at once
_CHUNK = 40  # longer words are spelled in chunks of so many bytes


class WordCodes:
    """Prefix-free binary codes, the shorter the more frequent a word.

    ``counts`` are those of the frequent words and of a text's end, which is
    the empty word. One more code, ``other``, announces a spelled word.
    """

    def __init__(self, words: list[bytes], counts: list[int], others: int):
        known = dict(zip(words, counts, strict=True))
        symbols = sorted([(max(1, others), None), (known.pop(b"", 1), b""), *((n, w) for w, n in known.items())], key=lambda s: (-s[0], s[1] or b""))
        total, before, codes, lengths = sum(n for n, _ in symbols), 0, [], []
        for n, _ in symbols:
            lengths.append((-(-total // n) - 1).bit_length())
            codes.append((before << lengths[-1]) // total)
            before += n
        self.ids = {w: i for i, (_, w) in enumerate(symbols)}
        self.other, self.end = self.ids.pop(None), self.ids[b""]
        self.codes, self.lengths = np.array(codes, np.uint64), np.array(lengths, np.int64)
        real = dict(zip(words, counts, strict=True))
        self.counts = np.array([0 if w is None else real.get(w, 0) for _, w in symbols], np.int64)

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.get, words, repeat(self.other)), np.int64, len(words))

    def before(self, ids: np.ndarray) -> np.ndarray:
        """Per word the latest very frequent word, the one before that, and the word before; ``ids`` are whole texts with their ends."""
        end, n = self.end, len(ids)
        frequent = ((ids < VERY_FREQUENT) & (ids != self.other)) | (ids == end)
        latest = np.cumsum(frequent) - frequent  # how many of these stand before each word
        values = np.concatenate([[end, end], ids[frequent]]).astype(np.int32)
        first, second = values[latest + 1], values[latest]
        second[first == end] = end  # nothing reaches over a text's start
        return np.stack([first, second, np.concatenate([[end], ids[:-1]])[:n].astype(np.int32)])

    def streams(self, ids: np.ndarray) -> Iterator[tuple[int, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]]]:
        """Bits of whole texts, in pieces that bound the memory, each with its number of words."""
        before = self.before(ids)
        for start in range(0, len(ids), _PIECE):
            part = ids[start : start + _PIECE]
            yield len(part), self._bits(part, before[:, start : start + _PIECE].astype(np.uint64) + np.uint64(1))

    def _bits(self, ids: np.ndarray, before: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
        order = np.argsort(-self.lengths[ids], kind="stable")
        codes, lengths, (first, second, previous) = self.codes[ids[order]], self.lengths[ids[order]], before[:, order]
        contexts = np.stack([np.zeros_like(first), first, first << np.uint64(20) | second, previous])
        contexts = (contexts * STEP + np.arange(1, WORD_CONTEXTS + 1, dtype=np.uint64)[:, None]) * FACTOR
        for at in range(int(lengths[0])):
            n = int(np.searchsorted(-lengths, -at, side="left"))  # the longer codes come first
            rest = codes[:n] >> (lengths[:n] - at - 1).astype(np.uint64)
            node = (rest >> np.uint64(1)) | np.uint64(1 << at)
            yield order[:n], slots_of(contexts[:, :n], node, WORD_SLOT_BITS), (rest & np.uint64(1)).astype(np.int64), min(at // 2, PLACES - 1)


def letter_bits(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """The bits of each word's bytes and of the space that ends it."""
    chunks, owners = [], []
    for i, word in enumerate(words):
        whole = word + bytes([_SPACE])
        for start in range(0, len(whole), _CHUNK):
            chunks.append(whole[start : start + _CHUNK])
            owners.append(i)
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
    order = np.argsort(-sizes, kind="stable")
    owner, sizes = np.array(owners, np.int64)[order], sizes[order]
    longest = int(sizes[0]) if len(sizes) else 0
    table = np.frombuffer(b"".join([chunks[i].ljust(longest, b"\0") for i in order]), np.uint8).reshape(len(chunks), -1).astype(np.uint64)
    so_far = np.zeros(len(chunks), np.uint64)
    for at in range(longest):
        n = int(np.searchsorted(-sizes, -at, side="left"))
        contexts = []
        for k, length in enumerate(LETTER_CONTEXTS):
            context = so_far[:n] if length is None else np.zeros(n, np.uint64)
            for back in range(1, min(length or 0, at) + 1):
                context = (context << np.uint64(8)) | (table[:n, at - back] + np.uint64(1))
            contexts.append((context + np.uint64(k + 1)) * FACTOR)
        hashed = np.stack(contexts)
        byte, node = table[:n, at], np.ones(n, np.uint64)
        for place in range(8):
            bit = (byte >> np.uint64(7 - place)) & np.uint64(1)
            yield owner[:n], slots_of(hashed, node, LETTER_SLOT_BITS), bit.astype(np.int64), place
            node = (node << np.uint64(1)) | bit
        so_far[:n] = (so_far[:n] + byte + np.uint64(1)) * STEP
