"""Writers and readers of the tables the jobs produce."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from casestar.session import new_work_dir, reliable_checkpoint

# Options that make ';'-separated headerless text round-trip NULL, '' and
# values holding the separator, quotes or outer spaces: quoting stays on (an
# empty string is written as ""), NULL is written as \N, and no whitespace is
# trimmed.  Backslashes and line breaks inside text are written as the codes below,
# so that text reading \N stays text and a row is one line, at which a file can be split.
DELIMITED_OPTIONS = {
    "sep": ";",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A compressed text file is read by one task, so it holds no more rows than this.
COMPRESSED_FILE_ROWS = 5_000_000
TEXT_CODES = {"\\": "\\b", "\n": "\\n", "\r": "\\r"}


def _recode_text(df: DataFrame, codes: Iterable[tuple[str, str]]) -> DataFrame:
    """Replace, in order, each first text of ``codes`` by its second in all string columns."""

    def recoded(name: str) -> Column:
        out = F.col(name)
        for old, new in codes:
            out = F.replace(out, F.lit(old), F.lit(new))
        return out.alias(name)

    return df.select(*[recoded(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema])


def write_delimited(df: DataFrame, dest: str, mode: str = "overwrite", compression: str = "none") -> None:
    """Export rows as ';'-separated text without a header, as plain files or compressed (such as ``gzip``)."""
    writer = _recode_text(df, list(TEXT_CODES.items())).write.mode(mode).options(**DELIMITED_OPTIONS)
    if compression != "none":
        writer = writer.option("maxRecordsPerFile", COMPRESSED_FILE_ROWS)
    writer.csv(dest, compression=compression)


def read_delimited(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ';'-separated text written by ``write_delimited``, binding fields by position.

    Reading fails if a field does not fit its column.
    """
    rows = spark.read.schema(schema).options(mode="FAILFAST", **DELIMITED_OPTIONS).csv(path)
    return _recode_text(rows, [(code, text) for text, code in reversed(TEXT_CODES.items())])


def append_delimited(spark: SparkSession, path: str, dest: str, schema: str) -> None:
    """Append exported text to the Parquet table at ``dest``.

    All fields are parsed before the table is touched, so a field that does not fit its
    column leaves the table as it was.
    """
    write_table(reliable_checkpoint(read_delimited(spark, path, schema)), dest, mode="append")


def write_table(
    df: DataFrame,
    dest: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    dynamic: bool = False,
    clustered: bool = False,
) -> None:
    """Write a Parquet table, partitioned by ``partition_by`` when given.

    Rows are clustered by the partition columns first, so a partition value is written by
    few tasks instead of by every task; Spark splits a value that holds much data over
    several tasks and joins small ones.  ``clustered`` says that ``df`` holds its rows that way
    already, which spares a shuffle of the whole table.  ``dynamic`` overwrites only
    the partitions present in ``df``.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by and not clustered else df
    writer = writer_df.write.mode(mode).option("compression", "zstd")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dest)


REPLACEMENT_SCHEMA = "copy string, partition_by array<string>, done boolean"


def replace_table(df: DataFrame, dest: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a table, or the partitions present in ``df``, so that a stop midway loses nothing.

    ``df`` may read the table itself.  Its rows are first written to a copy in the shared
    checkpoint folder, and the copy is noted beside the table.  If the overwrite is stopped,
    ``finish_replacement`` repeats it from the copy.
    """
    spark = df.sparkSession
    copy = new_work_dir(spark, "replacement")
    df.write.option("compression", "zstd").parquet(copy)
    _note_replacement(spark, dest, copy, partition_by, done=False)
    _overwrite_from(spark, df.schema, dest, copy, partition_by)


def finish_replacement(spark: SparkSession, dest: str) -> None:
    """Repeat a replacement of the table at ``dest`` that was stopped; call it before reading a table to change it."""
    notes = f"{dest}_replacements"
    if table_exists(spark, notes, REPLACEMENT_SCHEMA):
        noted = read_table_at(spark, notes, REPLACEMENT_SCHEMA).groupBy("copy", "partition_by").agg(F.bool_or("done").alias("done"))
        for r in noted.where("not done").collect():
            _overwrite_from(spark, spark.read.parquet(r["copy"]).schema, dest, r["copy"], r["partition_by"])


def _overwrite_from(spark: SparkSession, schema: StructType, dest: str, copy: str, partition_by: Sequence[str]) -> None:
    write_table(spark.read.schema(schema).parquet(copy), dest, partition_by, dynamic=bool(partition_by))
    _note_replacement(spark, dest, copy, partition_by, done=True)


def _note_replacement(spark: SparkSession, dest: str, copy: str, partition_by: Sequence[str], done: bool) -> None:
    columns = F.array(*[F.lit(c) for c in partition_by]).cast("array<string>")
    note = spark.range(0, 1, 1, 1).select(F.lit(copy).alias("copy"), columns.alias("partition_by"), F.lit(done).alias("done"))
    note.write.mode("append").parquet(f"{dest}_replacements")


def read_table_at(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table read with its declared schema (an empty table reads as no rows)."""
    return spark.read.schema(schema).parquet(path)


def table_exists(spark: SparkSession, path: str, schema: str) -> bool:
    """Whether a table folder exists at ``path``."""
    try:
        read_table_at(spark, path, schema).schema
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema: str, partition_by: Sequence[str] = ()) -> None:
    """Create an empty Parquet table with ``schema`` at ``path`` if none exists."""
    if not table_exists(spark, path, schema):
        write_table(spark.createDataFrame([], schema), path, partition_by, mode="overwrite")
