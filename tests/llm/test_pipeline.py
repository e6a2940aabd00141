"""Test the corpus pipeline end to end, checking that each stage's output propagates to the next."""

from collections import Counter
from random import Random

from pyspark.sql.functions import length, lit

import corpus_pipeline
from ledeline.llm.queries import BYTE_TOKENIZER
from ledeline.workspace import materialize_as_parquet
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    edge_case_rows,
    random_text,
    split_words,
)


def with_all_columns(df):
    return df.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )


def write_labels(spark, directory, labels: list[tuple]) -> None:
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(directory / "labels.parquet")
    )


def test_stages_handle_injected_spam_and_duplicates_among_edge_case_rows(
    spark, tmp_path
):
    rng = Random(0)
    clean_rows = [
        (1000 + n, random_text(rng, rng.randint(100, 400)), "abc"[n % 3])
        for n in range(60)
    ]
    # Inject synthetic spam, a near-duplicate and a document containing a duplicated substring.
    spam_rows = [(2000 + n, "BUY!!! $$$ " * (20 + n), "a") for n in range(20)]
    unique_text = random_text(rng, 150)
    duplicate_rows = [
        (3000, clean_rows[0][1] + " more", "a"),
        (3001, " ".join([*split_words(clean_rows[1][1])[:60], unique_text]), "b"),
    ]
    write_labels(
        spark,
        tmp_path,
        [(row[0], 1) for row in clean_rows[10:]]
        + [(row[0], 0) for row in spam_rows[5:]],
    )

    documents_df = with_all_columns(
        make_documents_df(
            spark, edge_case_rows() + clean_rows + spam_rows + duplicate_rows
        )
    )
    stage_outputs = {}
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert documents_df.dtypes == input_dtypes
        documents_df = materialize_as_parquet(stage(spark, documents_df, str(tmp_path)))
        stage_outputs[name] = documents_df.collect()

    ids_by_stage = {
        name: {row.doc_id for row in rows} for name, rows in stage_outputs.items()
    }
    assert {row[0] for row in clean_rows + duplicate_rows} <= ids_by_stage[
        "quality"
    ] and ids_by_stage["quality"].isdisjoint(row[0] for row in spam_rows)
    assert 3000 not in ids_by_stage["near_dedup"]
    deduplicated_rows = {
        (row.doc_id, row.text, row.n_chars) for row in stage_outputs["substring_dedup"]
    }
    assert {
        (doc_id, text, len(text))
        for doc_id, text, _ in [*clean_rows, (3001, unique_text, "b")]
    } <= deduplicated_rows
    repeat_counts = Counter(
        (row.doc_id, row.text, row.n_chars) for row in stage_outputs["mixing"]
    )
    assert (
        repeat_counts.keys() <= deduplicated_rows and max(repeat_counts.values()) == 2
    )

    expected_token_counts = Counter()
    packed_token_counts = Counter()
    for row in stage_outputs["mixing"]:
        expected_token_counts[row.doc_id] += (
            len(reference_token_ids(BYTE_TOKENIZER, row.text)) + 1
        )
    for piece in stage_outputs["packing"]:
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == expected_token_counts


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    with_all_columns(make_documents_df(spark, [])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_labels(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
