"""The corpus jobs: each reads its tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.byte_bpe import encode_and_decode
from tarnflow.llm.language import identify_languages
from tarnflow.llm.line_dedup import drop_repeated_lines
from tarnflow.llm.mixing import mix_sources, taken_words
from tarnflow.llm.ngram_join import join_similar
from tarnflow.llm.personal_data import describe_personal_data, find_personal_data
from tarnflow.llm.phrases import find_collocations
from tarnflow.llm.quality_ranking import rank_quality
from tarnflow.llm.quality_rules import BASE_COUNTS, judge_quality
from tarnflow.llm.token_counts import count_tokens
from tarnflow.llm.token_files import read_token_files, write_token_files
from tarnflow.llm.vector_dups import find_near_vectors
from tarnflow.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int):
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_and_decode(documents, tokenizer_file("byte_bpe_multi_50k.tiktoken")).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a 4,096-token window."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return count_tokens(documents, tokenizer_file("piece_bpe_32k.model"), limit=4096)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score for every document; a fifth of the ids is never learned from."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", (_fold(5) == 0).alias("held_out"))
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("quality").alias("label"))
    return rank_quality(documents, documents, labels).select("doc_id", "held_out", "score", "predicted")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules use."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    verdicts = judge_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"), labels)
    return verdicts.select("doc_id", *BASE_COUNTS, "base_failed", "kept", "probability")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a quarter of the ids is never learned from."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(documents.select("doc_id", "text", (_fold(4) == 2).alias("held_out")), documents.where(_fold(4) != 2))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token-id files, then list them as read back."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = new_work_dir(spark, "token-ids")
    files = write_token_files(documents, folder, tokenizer_file("word_bpe_49k.json"), end_token=2)
    return read_token_files(files).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources to their weights takes."""
    return taken_words(mix_sources(_table(spark, tables_dir, "documents")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    return join_similar(_table(spark, tables_dir, "documents"), width=4, percent=85)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more, and the one to keep of each."""
    return find_near_vectors(_table(spark, tables_dir, "embeddings"), least_cosine=0.95)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with each repeated line kept in one place only."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hang together most."""
    return find_collocations(_table(spark, tables_dir, "documents").select("text", "lang"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has e-mail addresses, IP addresses, card and phone numbers."""
    return describe_personal_data(find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text")))
