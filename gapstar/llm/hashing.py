"""Hashing many stretches of a text at once, in numpy."""

from __future__ import annotations

import numpy as np

# Two primes just below 2^31, each with a number whose powers weigh the places of a sequence.  Products stay
# below 2^62.  Sums modulo a power of two would be faster, but there are words that collide for any base.
_FIELDS = ((2_147_483_647, 1_146_408_573), (2_147_483_629, 1_805_902_651))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int, prime: int) -> np.ndarray:
    factors = np.ones(1, "uint64")
    while len(factors) < count:
        step = np.uint64(pow(base, len(factors), prime))
        factors = np.concatenate([factors, factors * step % np.uint64(prime)])
    return factors[:count]


class StretchHasher:
    """Hashes stretches of a sequence of small numbers from running sums over the sequence.

    Equal stretches have equal hashes wherever they stand; different ones collide about once in
    2^60 pairs.
    """

    _LETTERS = mix(np.arange(1, 257, dtype="uint64"))

    def __init__(self) -> None:
        self.up = self.down = [np.zeros(0, "uint64")] * len(_FIELDS)

    def __call__(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(codes) >= len(self.up[0]):
            size = len(codes) + len(codes) // 4 + 1
            self.up = [_powers(base, size, prime) for prime, base in _FIELDS]
            self.down = [_powers(pow(base, -1, prime), size, prime) for prime, base in _FIELDS]
        hashes = np.zeros(len(starts), "uint64")
        for (prime, _), up, down in zip(_FIELDS, self.up, self.down):
            prime = np.uint64(prime)
            if codes.dtype == "uint8":
                letters = (self._LETTERS % prime)[codes]
            else:
                letters = mix(codes.astype("uint64") + np.uint64(1)) % prime
            sums = np.zeros(len(codes) + 1, "uint64")
            np.cumsum(letters * up[:len(codes)] % prime, dtype="uint64", out=sums[1:])
            hashes = hashes << np.uint64(31) | (sums[ends] - sums[starts]) % prime * down[starts] % prime
        return mix(hashes)
