"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the documents that the stage
before kept and the folder of the tables; all but the last return documents
with the same columns. ``run`` writes what each stage returns to the shared
folder, so that a stage is computed once and a lost executor costs only its own
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, language_id, near_duplicates, packing, quality_classifier
from cartwheel.llm.files import store
from cartwheel.llm.jobs import END_ID, SEQUENCE_TOKENS, read_table, tokenizer_file

#: A document goes only where the classifier is fairly sure; the shortest texts give it little to judge by.
LEAST_QUALITY = 0.3
#: Token ids of the training set; the tokenizer's vocabulary fits into 16 bits.
ID_TYPE = "<u2"


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, learnt from the quality labels, rejects."""
    return quality_classifier.keep_good(docs, read_table(spark, root, "labels"), LEAST_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the stated languages."""
    return language_id.keep_known(docs, docs)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for each ``row``: the doc_id where those are complete and unique.

    Where ids are missing or repeated, the documents are stored with numbers.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.countDistinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("row", F.col("doc_id").cast("long"))
    return store(docs.withColumn("row", F.monotonically_increasing_id()), "numbered_rows")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id; one without an id only if none has one."""
    rows = with_row_ids(docs)
    classes = near_duplicates.near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = classes.join(rows.select("row", "doc_id"), "row").groupBy("class_id").agg(F.min(order)["row"].alias("row"))
    copies = store(classes.select("row").join(first, "row", "left_anti"), "near_copies")
    return rows.join(copies, "row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    rows = with_row_ids(docs)
    leaks = decontamination.find_leaks(rows.select(F.col("row").alias("doc_id"), "text"), read_table(spark, root, "benchmark"))
    leaks = store(leaks.select(F.col("doc_id").alias("row")).distinct(), "benchmark_leaks")
    return rows.join(leaks, "row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents and their places in sequences: the training set."""
    return packing.pack(packing.cut_documents(docs, tokenizer_file(), SEQUENCE_TOKENS, END_ID, ID_TYPE), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), f"pipeline_{name}")
    return docs
