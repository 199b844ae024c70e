"""Array expressions over per-row data of any length."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _totals(numbers: Column) -> Column:
    """0 and the running totals; copies its result for every entry, so it suits short arrays."""
    return F.aggregate(
        numbers, F.array(F.lit(0).cast("long")), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x))
    )


def offsets(lengths: Column) -> Column:
    """For each entry, the sum of the entries before it.

    Works in blocks of the square root of the array's length, so that a row with
    hundreds of thousands of entries stays cheap.  Give it a column that a projection
    has already computed, as it is read several times.
    """
    width = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(lengths)))).cast("int")
    last_block = F.greatest(F.lit(0), F.ceil(F.size(lengths) / width) - 1).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last_block), lambda i: _totals(F.slice(lengths, i * width + 1, width)))
    bases = _totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
    return F.flatten(
        F.zip_with(
            blocks,
            F.slice(bases, F.lit(1), last_block + 1),
            lambda block, base: F.transform(F.slice(block, F.lit(1), F.size(block) - 1), lambda x: x + base),
        )
    )
