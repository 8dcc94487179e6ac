"""Exact integer arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bigint has 2 ** 6 bits.
WORD_BITS = 6


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division of non-negative numbers without converting to floating point."""
    return F.call_function("div", dividend, F.lit(divisor))


def split_index(
    position: Column, size: Column | int, num_splits: Column | int
) -> Column:
    """Map a zero-based position in a list of `size` items to one of `num_splits` contiguous, near-equal splits.

    Split i covers the half-open range [floor(size * i / num_splits), floor(size * (i + 1) / num_splits)).
    """
    return int_divide((position + 1) * num_splits - 1, size)


def bitmap_word_index(value: Column | str) -> Column:
    """Return the index of the 64-bit bitmap word that contains the value's bit."""
    return F.shiftright(value, WORD_BITS)


def bitmap_bit_mask(value: Column | str) -> Column:
    """Return a bigint mask with only the value's bit set within its bitmap word."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(value, F.lit(1 << WORD_BITS)).cast("int"),
    )


def bitmap_count_distinct(value: Column | str) -> Column:
    """Count distinct non-null integers per group. The grouping key must include their `bitmap_word_index`.

    Unlike `count_distinct`, this shuffles one bigint per group, regardless of the number of rows or duplicates.
    """
    return F.coalesce(F.bit_count(F.bit_or(bitmap_bit_mask(value))), F.lit(0))
