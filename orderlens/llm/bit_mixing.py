"""Predict bits by mixing several hashed-context predictors, with weights learned online.

A stream cuts symbols into bits. It yields, for one bit of many symbols at a
time: their positions, a slot per context, the bits, and the place of the bit
in its symbol. Every slot counts the zeros and ones seen so far. A gate, made
of the place and of how well the two richest contexts are known, picks the
weights; the mixed result is refined by how such predictions turned out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

Stream = Iterable[tuple[np.ndarray, np.ndarray, np.ndarray, int]]

FACTOR, STEP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
PLACES, KNOWN = 8, (0, 3, 31)  # places told apart by the gates, and the counts above which a context is better known
GATES = PLACES * (len(KNOWN) + 1) ** 2
_LEVELS = 33  # of a predicted probability, for its refinement
_PRIOR = 0.05  # zeros and ones that every slot starts with
_CHECKED, _BLOCK = 1 << 22, 1 << 16


def slots_of(contexts: np.ndarray, node: np.ndarray, slot_bits: int) -> np.ndarray:
    """The slot of each (context, bits before this one in the symbol)."""
    return ((contexts ^ (node * STEP)) * FACTOR >> np.uint64(64 - slot_bits)).astype(np.int64)


def part_type(i: int) -> str:
    return "f8" if i < 0 else "f4"


def _known(total: np.ndarray) -> np.ndarray:
    return sum((total > n).view(np.uint8) for n in KNOWN)


@dataclass
class Mixer:
    """What was learned: bits by context and slot, weights by gate, and outcomes by gate and predicted level."""

    counts: np.ndarray  # (contexts, slots, 2)
    weights: np.ndarray
    outcomes: np.ndarray
    seen: int = 0

    @staticmethod
    def untrained(contexts: int, slot_bits: int) -> Mixer:
        return Mixer(
            np.zeros((contexts, 1 << slot_bits, 2), np.float32), np.full((GATES, contexts), 1.0 / contexts), np.zeros((GATES, _LEVELS, 2))
        )

    def learn(self, stream: Stream, rate: float) -> None:
        """Predict each bit, correct the weights by the error, then count the bit."""
        flat = self.counts.reshape(len(self.counts), -1)
        both = flat.view(np.complex64)  # a slot's zeros and ones in one look-up
        for _, slots, bit, place in stream:
            pairs = [both[k].take(s) for k, s in enumerate(slots)]
            inputs = [np.log((p.imag + np.float32(_PRIOR)) / (p.real + np.float32(_PRIOR))) for p in pairs]
            gate = _gate(place, *[_known(p.real + p.imag) for p in pairs[-2:]])
            total, level = _mix(self.weights, gate, inputs)
            error = bit - 1 / (1 + np.exp(-total))
            size = np.bincount(gate, minlength=GATES)
            step = rate / np.maximum(size, 100)  # a gate with few bits moves little
            for k, x in enumerate(inputs):
                self.weights[:, k] += step * np.bincount(gate, error * x, GATES)
            self.outcomes += np.bincount((gate * _LEVELS + level) * 2 + bit, minlength=self.outcomes.size).reshape(self.outcomes.shape)
            for k, s in enumerate(slots):
                np.add.at(flat[k], 2 * s + bit, np.float32(1))
            before, self.seen = self.seen, self.seen + len(bit)
            if before // _CHECKED != self.seen // _CHECKED:  # single precision counts in ones up to 2 ** 24 only
                self.counts[self.counts.max(axis=2) > 2 * _CHECKED] /= 2

    def parts(self) -> Iterator[tuple[int, bytes]]:
        """Numbered blocks of numbers. Added up over mixers that learned apart, they make one mixer."""
        if self.seen:
            yield -1, np.concatenate([[self.seen], self.seen * self.weights.ravel(), self.outcomes.ravel()]).tobytes()
            for i, block in enumerate(self.counts.reshape(-1, _BLOCK)):
                if block.any():
                    yield i, block.tobytes()

    def fill(self, parts: Iterable[tuple[int, bytes]]) -> Mixer:
        for i, data in parts:
            numbers = np.frombuffer(data, part_type(i))
            if i >= 0:
                self.counts.reshape(-1, _BLOCK)[i] = numbers
            else:
                self.seen = int(numbers[0])
                self.weights = (numbers[1 : 1 + self.weights.size] / self.seen).reshape(self.weights.shape)
                self.outcomes = numbers[1 + self.weights.size :].reshape(self.outcomes.shape)
        return self

    def predictor(self) -> Predictor:
        inputs = np.log((self.counts[..., 1] + np.float32(_PRIOR)) / (self.counts[..., 0] + np.float32(_PRIOR)))
        n = self.outcomes.sum(axis=2)
        return Predictor(
            inputs, _known(self.counts[-2:].sum(axis=2)), self.weights, (self.outcomes[..., 1] + 0.5) / (n + 1), 0.5 * n / (n + 100)
        )


def _gate(place: int, second: np.ndarray, richest: np.ndarray) -> np.ndarray:
    return (second * np.uint8(len(KNOWN) + 1) + richest).astype(np.int64) + place * (len(KNOWN) + 1) ** 2


def _mix(weights: np.ndarray, gate: np.ndarray, inputs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    total = sum(weights[:, k].astype(np.float32).take(gate) * x for k, x in enumerate(inputs)).clip(-15, 15)
    return total, (total * 2 + 16.5).clip(0, _LEVELS - 1).astype(np.int64)


@dataclass
class Predictor:
    """A trained mixer, ready for use: it no longer changes, so that a text's score depends on nothing but the text."""

    inputs: np.ndarray
    known: np.ndarray
    weights: np.ndarray
    ones: np.ndarray  # share of ones at each gate and level
    trust: np.ndarray  # and its part in the refined prediction

    def log_probability(self, stream: Stream, n: int) -> np.ndarray:
        """Natural logarithm of each of ``n`` symbols' probability."""
        result = np.zeros(n)
        for owner, slots, bit, place in stream:
            gate = _gate(place, self.known[0].take(slots[-2]), self.known[1].take(slots[-1]))
            total, level = _mix(self.weights, gate, [self.inputs[k].take(s) for k, s in enumerate(slots)])
            trust = self.trust[gate, level]
            one = ((1 - trust) / (1 + np.exp(-total)) + trust * self.ones[gate, level]).clip(1e-7, 1 - 1e-7)
            result += np.bincount(owner, np.log(np.where(bit > 0, one, 1 - one)), n)
        return result
