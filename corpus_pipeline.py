"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the tables directory. All stages except the last
preserve their input columns, including extra ones, and all return an empty result for empty input.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct, when

from ledeline import build_session
from ledeline.llm.encoding import resolve_tokenizer_path
from ledeline.llm.mixing import sample_mix
from ledeline.llm.near_duplicates import drop_near_duplicates
from ledeline.llm.packing import pack_documents
from ledeline.llm.quality import filter_by_quality
from ledeline.llm.queries import BYTE_TOKENIZER, read_corpus_table, training_labels
from ledeline.llm.substrings import remove_repeated_passages
from ledeline.workspace import materialize_as_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.3 by a classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty, and duplicate rows get the same result. If no documents are labelled, all are kept.
    """
    return filter_by_quality(docs, training_labels(spark, sf_dir))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group.

    Identical rows count as duplicates, as do all null and blank texts.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id.

    Documents that lose all their words are dropped, and those that lose some get an updated ``n_chars``. Rows with
    a null id or text are unchanged, and rows with the same id are not deduplicated against each other.
    """
    without_text = struct("*").withField("text", lit(""))
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", without_text.alias("document"))
    )
    is_unchanged = col("n_removed") == 0
    n_chars = when(is_unchanged, col("document.n_chars")).otherwise(length("text"))
    document = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    retained_df = deduped_df.where(is_unchanged | (col("n_removed") < col("n_words")))
    return retained_df.select(document.alias("document")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice, splitting a budget of 150% of the words across sources with cyclic weights 3, 1, 2.

    A document sampled twice yields two identical rows. A null source sorts last, and null text counts as zero words.
    """
    return sample_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 2048-token sequences, returning one row per segment with its token ids.

    Null text encodes to just the end-of-document token, and a null id stays null.
    """
    return pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
