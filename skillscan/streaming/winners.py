"""The order that chooses a posting's winning row, as one value.

A winner is the row with the latest load, ties broken by source_file,
result_pos and search_keyword, all descending with NULLs last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def loaded_text(loaded_at: Column) -> Column:
    return F.date_format(loaded_at, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def _packed_text(c: Column) -> Column:
    # "1" + text + terminator, NUL escaped, so a prefix sorts before longer text.
    escaped = F.replace(c, F.lit("\x00"), F.lit("\x00\x01"))
    return F.when(c.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), escaped, F.lit("\x00\x00")))


def _packed_int(c: Column) -> Column:
    # "1" + the value shifted to be non-negative, ten digits wide.
    shifted = (c.cast("long") + F.lit(2147483648)).cast("string")
    return F.when(c.isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.lpad(shifted, 10, "0")))


def packed_order(loaded_at: Column, source_file: Column, result_pos: Column, search_keyword: Column) -> Column:
    """The winner order as one string: a greater string is a better row.

    Each part is "0" when NULL, so NULL ranks below every value, or "1"
    followed by an order-preserving encoding of the value.  Python compares
    strings by code point, which is the order of Spark's UTF-8 bytes, so
    both rank rows alike.
    """
    return F.concat(_packed_text(loaded_text(loaded_at)), _packed_text(source_file),
                    _packed_int(result_pos), _packed_text(search_keyword))


def rank(order: tuple) -> tuple:
    """Comparable rank of ordering values: greater is better, NULL below everything."""
    return tuple((0,) if v is None else (1, v) for v in order)
