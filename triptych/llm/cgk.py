"""Locality-sensitive hashing (LSH) for word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. At each
step it emits the word at its pointer, then advances or not according to a random bit derived from the
step and the word. Two walks that an edit has misaligned tend to resynchronize and stay aligned
afterwards, so a small edit distance maps to a small Hamming distance. Sampling a few coordinates
of the embedding then yields LSH keys on which similar sequences are likely to collide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from triptych.llm.arrays import splitmix64

PADDING = 0
SAMPLES_PER_WALK = 8
COORDINATES_PER_SAMPLE = 4
NUM_TRIALS = 1000


def _random_odd_uint64(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.integers(0, 2**64, shape, np.uint64) | 1


@dataclass(frozen=True)
class RandomWalk:
    """One CGK embedding: per-step random multipliers (``coins``), sampled ``coordinates`` and their hash ``factors``."""

    coins: np.ndarray
    coordinates: np.ndarray
    factors: np.ndarray

    @classmethod
    def draw(cls, width: int, rng: np.random.Generator) -> RandomWalk:
        """Sample a walk with the expected number of steps needed to consume ``width`` words."""
        num_steps = 2 * width
        shuffled = rng.permuted(
            np.tile(np.arange(num_steps), (SAMPLES_PER_WALK, 1)), axis=1
        )
        coordinates = shuffled[:, :COORDINATES_PER_SAMPLE]
        return cls(
            _random_odd_uint64(rng, num_steps),
            coordinates,
            _random_odd_uint64(rng, coordinates.shape),
        )

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the word emitted at each step. Rows of word hashes must end in `PADDING`, which stops the pointer."""
        words = sequences.ravel()
        pointers = np.arange(len(sequences)) * sequences.shape[1]
        embedding = np.empty((len(self.coins), len(sequences)), np.uint64)
        for step, multiplier in enumerate(self.coins):
            embedding[step] = words[pointers]
            pointers += (embedding[step] * multiplier).view(np.int64) < 0
        return embedding

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return one LSH key per sample and sequence."""
        return splitmix64(
            (self.embed(sequences)[self.coordinates] * self.factors[:, :, None]).sum(
                axis=1
            )
        )


def _apply_random_edits(
    sequences: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``num_edits`` random substitutions, insertions or deletions. Shortened rows are padded with random words."""
    num_sequences, width = sequences.shape
    rows = np.arange(num_sequences)
    columns = np.arange(width)
    for _ in range(num_edits):
        position = rng.integers(0, width, num_sequences)
        shift = rng.integers(-1, 2, num_sequences)
        source_indices = np.where(
            columns >= position[:, None], columns + shift[:, None], columns
        )
        sequences = np.take_along_axis(
            np.column_stack((sequences, _random_odd_uint64(rng, num_sequences))),
            source_indices,
            axis=1,
        )
        sequences[rows, position] = np.where(
            shift > 0, sequences[rows, position], _random_odd_uint64(rng, num_sequences)
        )
    return sequences


def padded(sequences: np.ndarray) -> np.ndarray:
    """Append `PADDING` to every row."""
    return np.pad(sequences, ((0, 0), (0, 1)), constant_values=PADDING)


def sample_walks_for_recall(
    width: int, num_edits: int, recall: float
) -> list[RandomWalk]:
    """Sample walks until a ``recall`` fraction of `NUM_TRIALS` random sequences share a key with their edited copy."""
    rng = np.random.default_rng([width, num_edits])
    originals = _random_odd_uint64(rng, (NUM_TRIALS, width))
    originals, edited = padded(originals), padded(
        _apply_random_edits(originals, num_edits, rng)
    )
    walks: list[RandomWalk] = []
    while len(originals) > (1 - recall) * NUM_TRIALS:
        walks.append(RandomWalk.draw(width, rng))
        missed = (walks[-1].keys(originals) != walks[-1].keys(edited)).all(axis=0)
        originals = originals[missed]
        edited = edited[missed]
    return walks
