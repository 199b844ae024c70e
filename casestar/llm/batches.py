"""Handing texts to Python in Arrow batches of bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from casestar.session import reliable_checkpoint

ROWS_AT_A_TIME = 256
BATCH_BYTES = "2m"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` out and read it back, with Arrow batches of about ``BATCH_BYTES``.

    An executor holds a batch several times, outside its heap and in Python; rows here are
    whole texts or blocks of documents, which would fill Spark's much larger default.
    """
    conf = df.sparkSession.conf
    before = conf.get(_BATCH_SETTING)
    conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        return reliable_checkpoint(df)
    finally:
        conf.set(_BATCH_SETTING, before)


def values(column: pa.Array) -> Iterator:
    """The column's values as Python objects, converted a few rows at a time."""
    for start in range(0, len(column), ROWS_AT_A_TIME):
        yield from column.slice(start, ROWS_AT_A_TIME).to_pylist()
