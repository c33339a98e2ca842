"""Corpus jobs: each applies one operator of this package to a whole table under ``root``."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (
    decontamination, html_text, language_id, line_dedup, near_duplicates, packing, quality_classifier, quality_rules, token_alignment, token_files, warc
)
from cartwheel.session import run_folder
from cartwheel.sources.tables import table_path

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Score from which a document counts as good.
GOOD_SCORE = 0.7


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer in the folder that ``TOKENIZER_DIR`` names; by default the word-level one."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences: where each piece lies, and a checksum of its ids."""
    pieces = packing.cut_documents(read_table(spark, root, "documents"), tokenizer_file(), SEQUENCE_TOKENS, END_ID)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read them back: position, size and checksum of each."""
    folder = run_folder(spark, "token_files")
    corpus = token_files.write_token_files(read_table(spark, root, "documents"), folder, tokenizer_file(), END_ID)
    return token_files.token_file_digests(spark, corpus)


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of all documents, and which of them the quality rules keep."""
    verdicts = quality_rules.apply_rules(read_table(spark, root, "documents"))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken")
    return verdicts.select(*columns)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of all documents, learnt from the labels of three folds of four."""
    held_out = fold(4) == 2
    scores = quality_classifier.score(read_table(spark, root, "documents"), read_table(spark, root, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of all documents, learnt from the stated languages of two folds of three."""
    docs, held_out = read_table(spark, root, "documents"), fold(3) == 1
    found = language_id.identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of all documents."""
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in all documents, word for word or with other values."""
    return decontamination.find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def archive_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read them back: size, digest and kind of each record."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    files = warc.write_archives(read_table(spark, root, "pages"), run_folder(spark, "archives"), date)
    page, other = warc.page_number("record_id").alias("page_id"), warc.page_number("refers_to").alias("refers_to")
    return warc.read_archives(spark, files).select(page, "payload_bytes", "payload_digest", "record_type", other)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages."""
    return html_text.extract(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that others share: lines before, lines dropped, digest of the text left."""
    kept = line_dedup.drop_shared_lines(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_documents")


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer correspond in all documents."""
    return token_alignment.summarize(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
