"""A keyed permutation over an integer range of arbitrary size.

A balanced Feistel network permutes the domain rounded up to a perfect square, with cycle walking
for out-of-range results. See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import hashlib
import math

ROUNDS = 10


class Permutation:
    """A permutation of `range(size)` determined by a key and a tweak for domain separation."""

    def __init__(self, key: bytes, tweak: str, size: int):
        self.size = size
        self._side = math.isqrt(size - 1) + 1
        self._seed = hashlib.sha256(key).digest() + f"{tweak}:{size}".encode()

    def encrypt(self, value: int) -> int:
        """Apply the permutation to `value`."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._noise(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self.size:
                return value

    def decrypt(self, value: int) -> int:
        """Apply the inverse permutation to `value`."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - self._noise(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self.size:
                return value

    def step(self, value: int, steps: int) -> int:
        """Advance `value` in keyed cyclic order. Unlike `encrypt`, one step has no fixed points."""
        return self.decrypt((self.encrypt(value) + steps) % self.size)

    def _noise(self, round_index: int, half: int) -> int:
        hasher = hashlib.shake_256(self._seed + f":{round_index}:{half}".encode())
        return int.from_bytes(hasher.digest(self._side.bit_length() // 8 + 16))
