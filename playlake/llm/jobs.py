"""The operators applied to a folder of corpus tables.

Every job takes ``(spark, folder)``, where ``folder`` holds ``<table>.parquet``
for the tables ``documents`` (doc_id, text, lang, source, n_chars), ``pages``,
``benchmark`` and ``labels``. Jobs that tokenize read the vocabulary files from
the folder in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlake.llm import (
    context_tree, decontamination, html_text, language_id, lexical_search, license_scan, pieces, quality_rules, secret_scan,
    sharding, simhash, spelling, token_files,
)
from playlake.llm.tables import read

PIECES_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SHARDS = tuple(f"shard-{i:03}" for i in range(256))


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.scan(read(spark, folder, "documents"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    return pieces.encode(read(spark, folder, "documents"), vocabulary_file(PIECES_FILE))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    return decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language_id.cross_checked(read(spark, folder, "documents"), vocabulary_file(PIECES_FILE))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    return html_text.extract(read(spark, folder, "pages"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return license_scan.scan(read(spark, folder, "documents"))


def place_documents(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.place(read(spark, folder, "documents"), SHARDS)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_distance=2)


def round_trip_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return token_files.round_trip(read(spark, folder, "documents"), vocabulary_file(BYTE_LEVEL_FILE))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    stats = quality_rules.measured(read(spark, folder, "documents"))
    return quality_rules.judge(stats, quality_rules.learn_rules(stats, read(spark, folder, "labels")))


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return lexical_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def group_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return spelling.group_variants(read(spark, folder, "documents"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, chosen by id, is scored without being learned from."""
    tenth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return context_tree.score(read(spark, folder, "documents"), tenth)
