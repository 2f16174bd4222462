"""Keyed, format-preserving permutations of integers and symbol sequences."""

import hashlib
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCycle:
    """A keyed cyclic permutation that maps each value in a domain to its successor in a secret ordering.

    A Feistel network defines the ordering. Stepping along it, rather than using the network's output directly,
    ensures that no value maps to itself.

    Attributes:
        step: 1 maps a value to its pseudonym, and -1 recovers the original value.
    """

    key: bytes
    step: int = 1

    def number(
        self,
        value: int,
        size: int,
        tweak: str,
        is_valid: Callable[[int], bool] = lambda value: True,
    ) -> int:
        """Cycle-walk to the next valid integer below ``size``. Each ``tweak`` and size gives a separate ordering."""
        modulus = math.isqrt(size - 1) + 1
        seed = hashlib.blake2b(
            f"{tweak}:{size}".encode(), key=hashlib.blake2b(self.key).digest()
        ).digest()

        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                hashlib.shake_256(b"%b%d:%d" % (seed, round_index, half)).digest(
                    modulus.bit_length() // 8 + 9
                )
            )

        left, right = divmod(value, modulus)
        for round_index in range(_NUM_ROUNDS):
            left, right = right, (left + round_function(round_index, right)) % modulus
        position = left * modulus + right
        while True:
            position = (position + self.step) % modulus**2
            left, right = divmod(position, modulus)
            for round_index in reversed(range(_NUM_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            if (candidate := left * modulus + right) < size and is_valid(candidate):
                return candidate

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Map ``symbols`` to the next sequence in the cycle, drawing each symbol from its position's alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            result.append(alphabet[index])
        return result[::-1]
