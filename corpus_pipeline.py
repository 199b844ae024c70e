"""Turn a table of documents into packed training sequences, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps, with all their
columns; the last one returns the packed pieces.  ``run`` writes each stage's result as
Parquet under the session's shared checkpoint folder and reads it back for the next.

The first stage gives every row its own key, ``row_key``, and all stages decide and drop by
it.  Rows that repeat a doc_id, or have none, are thus documents of their own: different
texts under one doc_id all stay, and of a row stored twice one copy stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casestar.llm import exact_dedup, language_id, near_duplicates, packing, pii
from casestar.llm.batches import materialize
from casestar.session import read_table


ROW_KEY = "row_key"


def _with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with row keys; written out if they are new, as only stored keys stay the same."""
    return docs if ROW_KEY in docs.columns else materialize(docs.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def _by_row(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with the row key as their doc_id."""
    return docs.select(F.col(ROW_KEY).alias("doc_id"), "text")


def _one_of_each(docs: DataFrame, groups: DataFrame, largest: bool) -> DataFrame:
    """``docs`` with one row of each group in ``groups`` (doc_id, the row key, and group); rows in no group stay.

    The row with the largest (or smallest) doc_id stays, one without a doc_id only if no
    other has one.  The dropped keys are written out first, so that Spark knows their size
    and moves the texts only if there are too many keys to broadcast.
    """
    groups = groups.select(F.col("doc_id").alias(ROW_KEY), "group")
    members = materialize(groups.join(docs.select(ROW_KEY, F.col("doc_id").cast("long")), ROW_KEY))
    place = F.struct(F.col("doc_id").isNotNull() == F.lit(largest), "doc_id", ROW_KEY)
    stays = members.groupBy("group").agg((F.max if largest else F.min)(place).alias("stays")).select(f"stays.{ROW_KEY}")
    dropped = materialize(members.select(ROW_KEY).join(stays, ROW_KEY, "left_anti"))
    return docs.join(dropped, ROW_KEY, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's language as ``lang_pred`` and drop the documents without a letter.

    Without labelled documents to learn from, the language is ``und`` and all texts with letters stay.
    """
    language = language_id.language_of(F.col("text"), language_id.learn_profiles(docs))
    return docs.where(language_id.has_letters(F.col("text"))).withColumns({"lang_pred": language, ROW_KEY: F.monotonically_increasing_id()})


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the row with the largest doc_id of each group of equal texts, one row if several have it."""
    docs = _with_keys(docs)
    copies = exact_dedup.exact_duplicates(_by_row(docs)).where("group_size > 1")
    return _one_of_each(docs, copies.withColumnRenamed("keep_id", "group"), largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the row with the smallest doc_id of each group of near duplicates, one row if several have it."""
    docs = _with_keys(docs)
    groups = near_duplicates.near_duplicates(_by_row(docs))
    return _one_of_each(docs, groups.withColumnRenamed("component_id", "group"), largest=False)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    masked = pii.mask_spans(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay all documents' tokens into sequences of at most 1024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language ID", keep_known_languages),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the document table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
