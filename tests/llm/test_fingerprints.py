"""Test Merkle tree text fingerprints against a pure Python reference implementation."""

import hashlib
import re
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ledeline.llm.fingerprints import (
    edited_paragraphs,
    edited_sentences,
    fingerprint_documents,
    sentence_similarity,
    merkle_tree,
)
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text


def split_sentences(text: str | None) -> list[str]:
    return [
        sentence
        for line in (text or "").split("\n")
        for sentence in re.split(r"(?<=[.!?] )", line)
    ]


def reference_root_hash(text: str | None) -> str:
    def digest(*parts: str) -> str:
        return hashlib.sha256(" ".join(parts).encode()).hexdigest()

    sections = [[]]
    for line in (text or "").split("\n"):
        sections[-1].append(
            digest(
                "paragraph",
                *(digest("sentence", sentence) for sentence in split_sentences(line)),
            )
        )
        if not line or sections[-1][-1][0] in "01":
            sections.append([])
    return digest(
        "text",
        *(
            digest("section", *paragraph_hashes)
            for paragraph_hashes in sections
            if paragraph_hashes
        ),
    )


def reference_similarity(a: str | None, b: str | None) -> float:
    left, right = (set(split_sentences(text)) for text in (a, b))
    return sum(len(sentence) + 1 for sentence in left & right) / sum(
        len(sentence) + 1 for sentence in left | right
    )


def compare_fingerprints(spark, pairs: list[tuple]) -> list:
    trees_df = spark.createDataFrame(pairs, "a string, b string").select(
        *(merkle_tree(name).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    return trees_df.select(
        a["root"] == b["root"],
        edited_paragraphs(a, b)["number"],
        sentence_similarity(a, b),
    ).collect()


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(spark, capsys):
    rows = (
        fingerprint_documents(make_documents_df(spark, edge_case_rows()))
        .drop("tree")
        .collect()
    )
    assert len(rows) == len(edge_case_rows())
    assert all(
        row.fingerprint == reference_root_hash(row.text) and row["a.b"] == "extra"
        for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    assert fingerprint_documents(make_documents_df(spark, [])).collect() == []

    fingerprint_documents(
        spark.range(1).withColumn("text", col("id").cast("string"))
    ).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_locates_edited_paragraphs(spark):
    lines = [
        f"{number} {random_text(Random(number), 6)}".replace("\n", " ")
        for number in range(60)
    ]
    text = "\n".join(lines)
    edited_text = "\n".join(["new", *lines[:30], "other", *lines[31:], "new"])
    pairs = [
        (text, text),
        (edited_text, text),
        (text, edited_text),
        ("b\na", "a\nb"),
        (None, ""),
        ("x", None),
        ("a\n", "a"),
    ]
    results = compare_fingerprints(spark, pairs)
    assert [row[0] for row in results] == [
        True,
        False,
        False,
        False,
        True,
        False,
        False,
    ]
    assert [row[1] for row in results] == [[], [0, 31], [30], [], [], [0], [1]]
    assert [row[2] for row in results] == pytest.approx(
        [reference_similarity(*pair) for pair in pairs]
    )


def test_locates_edited_sentence_within_paragraph(spark):
    trees = [
        merkle_tree(lit(f"Title\nOne. Two! {word} three? Four. "))
        for word in ("Now", "Then")
    ]
    [edited] = (
        spark.range(1)
        .select(*trees)
        .toDF("a", "b")
        .select(edited_sentences(col("a"), col("b")))
        .first()[0]
    )
    assert (edited.paragraph, edited.number, edited.length) == (
        1,
        2,
        len("Now three? "),
    )


def test_handles_texts_with_many_paragraphs(spark):
    left, right = (
        "\n".join(map(str, range(start, start + 40_000))) for start in (0, 20_000)
    )
    [(_, edited, similarity)] = compare_fingerprints(spark, [(left, right)])
    assert edited == list(range(20_000)) and similarity == pytest.approx(
        reference_similarity(left, right)
    )
