"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding, label). Large outputs, such as token ids and texts, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from ledeline.llm.embeddings import link_embeddings
from ledeline.llm.encoding import resolve_tokenizer_path
from ledeline.llm.mixing import mix_sources
from ledeline.llm.near_duplicates import near_duplicate_classes
from ledeline.llm.packing import pack_documents
from ledeline.llm.quality import score_quality
from ledeline.llm.substrings import remove_repeated_passages
from ledeline.llm.token_counts import count_tokens
from ledeline.llm.token_shards import read_token_shards, write_token_shards
from ledeline.llm.words import WHITESPACE_PATTERN, word_count
from ledeline.sources.tables import table_path
from ledeline.workspace import scratch_path, materialize_as_parquet

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, sf_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named table from ``sf_dir`` with all its columns."""
    return spark.read.parquet(table_path(sf_dir, name))


def with_id_checksums(df: DataFrame) -> DataFrame:
    """Replace the ``ids`` column with its checksum, ``ids_crc32``."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the classifier."""
    return coalesce(crc32(col(doc_id).cast("string")) % 5 == 0, lit(False))


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels available for training, excluding the holdout set."""
    return read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())


def grammar_token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as Re-Pair shards, then read back each document's token offset, length and checksum."""
    path = scratch_path(spark, "token-shards")
    write_token_shards(
        read_corpus_table(spark, sf_dir), path, resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return with_id_checksums(read_token_shards(spark, path)).drop("file")


def cost_balanced_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the chunks of all documents into cost-balanced sequences of 2048 tokens."""
    return with_id_checksums(
        pack_documents(
            read_corpus_table(spark, sf_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
        )
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    counts_df = count_tokens(
        read_corpus_table(spark, sf_dir), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's calibrated quality score, and whether its label was held out from training."""
    scored_df = score_quality(
        read_corpus_table(spark, sf_dir), training_labels(spark, sf_dir)
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in earlier documents; return word counts and a digest of the remainder."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, sf_dir).select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, using five-word shingles and a minimum similarity of 0.8."""
    return near_duplicate_classes(read_corpus_table(spark, sf_dir))


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at a minimum cosine similarity of 0.93."""
    return link_embeddings(read_corpus_table(spark, sf_dir, "embeddings"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the words sampled per document with source weights cycling 3, 1, 2, a 150% corpus budget and 2 epochs."""
    sizes_df = read_corpus_table(spark, sf_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed_df = mix_sources(materialize_as_parquet(sizes_df), size=col("size"))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "repeats"
    )
