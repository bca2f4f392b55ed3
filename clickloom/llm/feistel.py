"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

The digits at even and odd positions form the two halves of an alternating Feistel network. Each round hashes one
half with the key and adds the result to the other, digit by digit, modulo each digit's radix. The permutation is
format-preserving at any length without cycle walking, and can be inverted with the key.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat_ws,
    lit,
    pmod,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.columns import let

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel permutation keyed by ``secret``. Set ``inverse`` to decrypt."""

    secret: str = field(repr=False)
    inverse: bool = False

    def permute(self, digits: Column, radices: Column, domain: str) -> Column:
        """Permute an array of ``digits``, each less than its entry in ``radices``. Each ``domain`` has its own key."""
        key = hashlib.sha256(f"{domain}:{self.secret}".encode()).hexdigest()
        rounds, sign = (
            (range(ROUNDS - 1, -1, -1), -1) if self.inverse else (range(ROUNDS), 1)
        )

        def run_rounds(bases: Column) -> Column:
            def apply_round(state: Column, round_num: Column) -> Column:
                def shift_half(round_hash: Column) -> Column:
                    def shift_digit(digit: Column, i: Column) -> Column:
                        shifted = pmod(
                            digit + sign * pmod(xxhash64(round_hash, i), bases[i]),
                            bases[i],
                        )
                        return when((i + round_num) % 2 == 0, shifted).otherwise(digit)

                    return transform(state, shift_digit)

                fixed_half = F.filter(
                    state, lambda _, i: (i + round_num) % 2 == 1
                ).cast("array<string>")
                return let(
                    sha2(
                        concat_ws(",", lit(key), round_num, size(state), fixed_half),
                        256,
                    ),
                    shift_half,
                )

            return aggregate(
                lit(list(rounds)), digits.cast("array<bigint>"), apply_round
            )

        return let(radices, run_rounds)
