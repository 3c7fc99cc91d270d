"""A keyed pseudorandom permutation over an integer range of arbitrary size."""

from __future__ import annotations

import hashlib
import math

_ROUNDS = 10


class Feistel:
    """A Feistel network on a square domain covering ``range(size)``, with a BLAKE2b round function.

    Out-of-range results are re-encrypted until they fall in range (cycle walking), which keeps the
    mapping bijective (Black and Rogaway, 2002). Each ``tweak`` gives an independent permutation.
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        derived_key = hashlib.blake2b(key).digest()
        self._keyed = hashlib.blake2b(f"{tweak}:{size}:".encode(), key=derived_key)

    def neighbour(self, value: int, step: int = 1) -> int:
        """Return the value ``step`` positions after ``value`` in the keyed cyclic order.

        Unlike plain encryption this has no fixed points, and a step of -1 inverts a step of 1.
        """
        return self.decrypt((self.encrypt(value) + step) % self._size)

    def encrypt(self, value: int) -> int:
        """Return the position of ``value`` in the permutation."""
        while True:
            left, right = divmod(value, self._side)
            for round_idx in range(_ROUNDS):
                left, right = right, (left + self._mix(round_idx, right)) % self._side
            if (value := left * self._side + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        """Invert ``encrypt``, mapping a position in the permutation back to its original value."""
        while True:
            left, right = divmod(value, self._side)
            for round_idx in reversed(range(_ROUNDS)):
                left, right = (right - self._mix(round_idx, left)) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def _mix(self, round_idx: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(b"%d:%d" % (round_idx, half))
        return int.from_bytes(hasher.digest())
