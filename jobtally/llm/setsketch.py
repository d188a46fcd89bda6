"""SetSketch, from Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element draws an exponentially distributed value for every register. A register stores the minimum,
quantized to a 16-bit level on a logarithmic scale. The sketch of a union is the register-wise maximum level,
and the probability that two sketches agree in a register approximates the Jaccard similarity of their sets.
"""

import numpy as np

from jobtally.llm.batches import GOLDEN_RATIO_64, mix_hash64

# With this base and rate, 16 bits cover sets of up to 10^18 elements.
BASE = 1.001
_RATE = 20.0
_MAX_LEVEL = 2**16 - 1
LEVEL_DTYPE = np.dtype("<u2")

_DRAWS_PER_PASS = 1 << 15
_BISECTION_STEPS = 20


def compute_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return one row of register levels per set.

    ``elements`` holds the concatenated 64-bit hashes of all sets, and ``set_sizes`` the length of each set.

    An element's values are drawn in ascending order, with exponential spacings, and each is assigned to a random
    register. Sampling stops once the element cannot lower any register, so a large set costs about one draw per
    element.
    """
    minima = np.full((len(set_sizes), num_registers), np.inf)
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        draws = np.arange(
            num_drawn,
            num_drawn + max(1, min(num_registers, _DRAWS_PER_PASS // len(elements))),
            dtype=np.uint64,
        )
        bits = mix_hash64(elements + (draws[:, None] + 1) * GOLDEN_RATIO_64)
        points = -np.log(((bits >> 24) + 0.5) / 2**40) / (_RATE * num_registers)
        points[0] += last_points
        points = np.cumsum(points, axis=0)
        register_ids = ((bits & 0xFFFFFF) * num_registers >> 24).astype(np.int64)
        np.minimum.at(
            minima.reshape(-1),
            (set_ids * num_registers + register_ids).ravel(),
            points.ravel(),
        )

        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        num_drawn += len(draws)
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, _MAX_LEVEL).astype(
        LEVEL_DTYPE
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointLikelihood:
    """Likelihood function of the Jaccard similarity for pairs of sketches with known, positive set sizes.

    Unlike a count of equal registers, it also uses which side is higher where the registers differ.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._outcomes = [
            (left > right).sum(axis=1),
            (left < right).sum(axis=1),
            (left == right).sum(axis=1),
        ]
        self._share = left_sizes / (left_sizes + right_sizes)
        self._ceiling = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` for each pair."""
        left_share = self._share
        right_share = 1 - self._share
        p_higher = _probability_higher(left_share - right_share * similarity)
        p_lower = _probability_higher(right_share - left_share * similarity)
        probabilities = np.maximum(
            [p_higher, p_lower, 1 - p_higher - p_lower], np.finfo(float).tiny
        )
        return (self._outcomes * np.log(probabilities)).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return each pair's maximum-likelihood similarity by bisecting on the slope of the concave log-likelihood."""
        low = np.zeros_like(self._ceiling)
        high = self._ceiling
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            is_increasing = self.log(middle + (high - low) / 2**10) > self.log(middle)
            low = np.where(is_increasing, middle, low)
            high = np.where(is_increasing, high, middle)
        return (low + high) / 2


def _probability_higher(exclusive_share: np.ndarray) -> np.ndarray:
    return -np.log1p(-exclusive_share * (BASE - 1) / BASE) / np.log(BASE)
