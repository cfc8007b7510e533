"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark expressions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


@dataclass(frozen=True)
class Feistel:
    """An alternating Feistel network with SHA-256 as its round function; `inverse` inverts the permutation."""

    key: Column
    inverse: bool = False

    def permute(self, values: Column, radices: Column, tweak: Column) -> Column:
        """Map an array with 0 <= values[i] < radices[i] to another such array, bijectively for each `tweak`.

        The even and odd indices form the two halves. Each round adds a keyed hash of one half to the other,
        element-wise. The domain size is exactly the product of the radices, so no cycle walking is needed.
        """

        def apply_round(state: Column, round_number: Column) -> Column:
            other_half = F.filter(
                state, lambda _, index: (index + round_number) % 2 == 1
            ).cast("string")
            seed = F.sha2(
                F.concat_ws(
                    "|",
                    self.key,
                    tweak,
                    radices.cast("string"),
                    round_number,
                    other_half,
                ),
                256,
            )

            def shift_digit(seed: Column, value: Column, index: Column) -> Column:
                shift = F.conv(
                    F.substring(F.sha2(F.concat_ws("|", seed, index), 256), 1, 15),
                    16,
                    10,
                ).cast("bigint")
                shifted = F.pmod(
                    value - shift if self.inverse else value + shift, radices[index]
                )
                return F.when((index + round_number) % 2 == 0, shifted).otherwise(value)

            return let(
                seed,
                lambda seed: F.transform(
                    state, lambda value, index: shift_digit(seed, value, index)
                ),
            )

        rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
        return F.aggregate(
            F.reverse(rounds) if self.inverse else rounds,
            values.cast("array<bigint>"),
            apply_round,
        )
