"""Bitset encoding of a visit's diagnosis indicators.

A visit has hundreds or thousands of indicator columns, of which about two are set. Packing them into a
few 64-bit words right after the scan makes them cheap to join and shuffle. The codes of any number
of visits can then be merged with ``bit_or``, which has a fixed-size buffer and supports partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from prodrome.functions.wide import number_array, quoted, string_array, text_literal

# Leave the sign bit unset so that arithmetic on a word cannot overflow.
_BITS_PER_WORD = 63


class CodeColumns:
    """Indicator columns sorted by code in ascending order. A code's id is its index in that order.

    A code is its column's name in upper case, and is set on a row only where the cell equals 1.
    """

    def __init__(self, columns: Iterable[str]):
        self.columns = sorted(columns, key=str.upper)
        self.codes = [column.upper() for column in self.columns]
        starts = range(0, max(len(self.columns), 1), _BITS_PER_WORD)
        self._words = [self.columns[start : start + _BITS_PER_WORD] for start in starts]

    def __len__(self) -> int:
        return len(self.columns)

    def listed(self) -> Column:
        """Return the comma-joined codes set on a row, or an empty string if there are none."""
        return self._joined("if({cell} = 1, {code}, NULL)")

    def cells_other_than(self, *expected_values: int) -> Column:
        """Return the cells with unexpected values, comma-joined as ``A064=2`` or ``A064=null``."""
        values_sql = ", ".join(map(str, expected_values))
        entry_template = "concat({code}, '=', coalesce(string({cell}), 'null'))"
        return self._joined(f"if({{cell}} IN ({values_sql}), NULL, {entry_template})")

    def any_set(self) -> Column:
        """Return whether a row has at least one of these codes."""
        return F.expr(
            " OR ".join(f"{quoted(column)} <=> 1" for column in self.columns) or "false"
        )

    def packed(self) -> Column:
        """Pack the codes set on a row into a bitset: an array of 64-bit words named ``code_bits``."""
        words = (
            " | ".join(
                f"if({quoted(column)} = 1, {1 << bit}L, 0L)"
                for bit, column in enumerate(word)
            )
            or "0L"
            for word in self._words
        )
        return F.expr(f"array({', '.join(words)})").alias("code_bits")

    def merged(self, condition: Column | None = None) -> Column:
        """Aggregate ``code_bits`` with bitwise OR over a group's rows, optionally filtered by a condition."""
        bits = (
            F.col("code_bits")
            if condition is None
            else F.when(condition, F.col("code_bits"))
        )
        return F.array(
            *(F.coalesce(F.bit_or(bits[i]), F.lit(0)) for i in range(len(self._words)))
        )

    def running(self, window: WindowSpec) -> Column:
        """Aggregate ``code_bits`` with bitwise OR over a window."""
        words = (
            F.bit_or(F.col("code_bits")[i]).over(window)
            for i in range(len(self._words))
        )
        return F.array(*(F.coalesce(word, F.lit(0)) for word in words))

    def name(self, code_id: Column) -> Column:
        """Look up a code by its id."""
        return F.get(string_array(self.codes), code_id)

    def names(self, ids: Column) -> Column:
        """Return the comma-joined codes for the given ids."""
        return F.array_join(F.transform(ids, lambda code_id: self.name(code_id)), ",")

    def _joined(self, template: str) -> Column:
        exprs = (
            template.format(cell=quoted(column), code=text_literal(column.upper()))
            for column in self.columns
        )
        return F.expr(f"concat_ws({', '.join([text_literal(','), *exprs])})")


def code_ids(bits: Column | str) -> Column:
    """Unpack a bitset into ascending code ids, iterating over the set bits only."""

    def clear_lowest_bit(word: Column, _: Column) -> Column:
        return word.bitwiseAND(word - 1)

    def lowest_bit_index(word: Column) -> Column:
        return F.bit_count(word.bitwiseXOR(word - 1)) - 1

    def unpack_word(word: Column, word_index: Column) -> Column:
        def nth_id(_: Column, n: Column) -> Column:
            return word_index * _BITS_PER_WORD + F.aggregate(
                F.array_repeat(F.lit(0), n), word, clear_lowest_bit, lowest_bit_index
            )

        return F.transform(F.array_repeat(F.lit(0), F.bit_count(word)), nth_id)

    return F.flatten(F.transform(bits, unpack_word))


def explode_ids(ids: str, with_place: bool = False) -> Column:
    """Explode a derived array column of ids, using ``posexplode`` if ``with_place`` is set.

    Given a bare column, Spark would infer a filter on its size and recompute the column to evaluate that filter.
    """
    all_ids = F.slice(ids, 1, F.size(ids))
    return F.posexplode(all_ids) if with_place else F.explode(all_ids)


def code_count(bits: Column | str) -> Column:
    """Count the codes in a bitset."""
    return F.aggregate(bits, F.lit(0), lambda acc, word: acc + F.bit_count(word))


def sum_of_weights(ids: Column | str, weights: Iterable[float]) -> Column:
    """Sum the per-code weights over an array of code ids."""
    weight_array = number_array(weights)
    return F.aggregate(
        ids, F.lit(0.0), lambda acc, code_id: acc + weight_array[code_id]
    )
