"""Bitmask helpers for sets of integers from 0 to 63, stored in a single long."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    getbit,
    lit,
    sequence,
    shiftleft,
)

from pinglake.functions.columns import ColumnOrName, as_column

MASK_BITS = 64


def single_bit_mask(offset: ColumnOrName) -> Column:
    """Return a mask with only the bit at ``offset`` set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), as_column(offset).cast("int")
    )


def has_bit(mask: ColumnOrName, offset: ColumnOrName) -> Column:
    """Return whether the bit at ``offset`` is set."""
    return getbit(mask, offset) == 1


def set_bit_offsets(mask: ColumnOrName) -> Column:
    """Return the offsets of the mask's set bits in ascending order."""
    offsets = sequence(lit(0), lit(MASK_BITS - 1))
    return F.filter(offsets, lambda offset: has_bit(mask, offset))


def next_set_bit(mask: ColumnOrName, offset: ColumnOrName) -> Column:
    """Return the offset of the first set bit above ``offset``. One must exist below bit 63."""
    higher_bits = clear_bits(mask, single_bit_mask(as_column(offset) + 1) - 1)
    return bit_count(clear_bits(higher_bits - 1, higher_bits))


def bit_transitions(mask: ColumnOrName) -> Column:
    """Mark bits that differ from the next lower bit: the start and exclusive end of each run."""
    return as_column(mask).bitwiseXOR(shiftleft(mask, 1))


def clear_bits(mask: ColumnOrName, bits_to_clear: ColumnOrName) -> Column:
    """Return ``mask`` with every bit in ``bits_to_clear`` unset."""
    return as_column(mask).bitwiseAND(bitwise_not(bits_to_clear))
