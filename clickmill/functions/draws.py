"""Deterministic pseudo-random column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import expr

from clickmill.functions.quoting import sql_array, quote_identifier, sql_text


@dataclass(frozen=True)
class Draws:
    """Generate uniformly distributed values by hashing a seed, the ``key`` column and a draw name.

    Unlike ``rand``, the results are stable across partitionings, batches and retries.
    """

    key: str
    seed: int
    scope: str = ""

    def within(self, scope: str) -> "Draws":
        """Return a generator in a nested scope, with independent draws even for the same names."""
        return replace(self, scope=f"{self.scope}{scope}.")

    def integer(self, name: str, lo: int, hi: int) -> Column:
        """Draw an integer between ``lo`` and ``hi``, inclusive."""
        return expr(self._integer(name, lo, hi))

    def decimal(self, name: str, lo: int, hi: int, places: int) -> Column:
        """Draw a double between ``lo`` and ``hi`` with ``places`` decimal places."""
        scale = 10**places
        return expr(f"{self._integer(name, lo * scale, hi * scale)} / {scale}D")

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Draw one value from ``options``."""
        index = self._integer(name, 0, len(options) - 1)
        return expr(f"{sql_array(options)}[int({index})]")

    def number_groups(
        self, name: str, separator: str, *ranges: tuple[int, int]
    ) -> Column:
        """Draw one integer from each range and join them with ``separator``."""
        groups = [
            f"string({self._integer(f'{name}.{index}', lo, hi)})"
            for index, (lo, hi) in enumerate(ranges)
        ]
        return expr(f"concat_ws({sql_text(separator)}, {', '.join(groups)})")

    def hex_digits(self, name: str, length: int) -> Column:
        """Draw a lowercase hexadecimal string of ``length`` digits, up to 64."""
        return expr(f"substring(sha2(string({self._hash(name)}), 256), 1, {length})")

    def _integer(self, name: str, lo: int, hi: int) -> str:
        return f"(pmod({self._hash(name)}, {hi - lo + 1}L) + {lo}L)"

    def _hash(self, name: str) -> str:
        return f"xxhash64({quote_identifier(self.key)}, {sql_text(f'{self.seed}:{self.scope}{name}')})"
