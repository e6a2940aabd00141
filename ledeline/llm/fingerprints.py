"""Merkle trees over the paragraphs and sections of a text, using only built-in Spark expressions.

Each line is a paragraph. Sections use content-defined chunking: a section ends at a blank line or at a paragraph whose
digest is below a threshold (about one in eight). Texts without blank lines therefore still have sections, and inserting
a paragraph only affects its own section. The leaves are sentences, so edits can be located within long paragraphs.

A tree is a struct of the ``root`` digest and ``sections``, which contain ``paragraphs``, which contain ``sentences``.
Every node has a ``digest``. A paragraph also has a ``number`` (its zero-based index in the text) and a ``length`` in
code points. A sentence has its ``paragraph`` index, its ``number`` within that paragraph, and its ``length``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

SENTENCE_BREAK = "(?<=[.!?] )"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark would otherwise recompute it for each array element."""
    return transform(array(value), lambda bound: func(bound))[0]


def _digest(node_type: str, content: Column) -> Column:
    """Hash content with a node type prefix, so that a paragraph containing digests cannot collide with a section."""
    return sha2(concat_ws(" ", lit(node_type), content), 256)


def _build_paragraph_node(line: Column, number: Column) -> Column:
    def build_node(
        digest: Column, text: Column, index: Column, extra_field: Column
    ) -> Column:
        return struct(
            digest.alias("digest"),
            index.alias("number"),
            F.length(text).alias("length"),
            extra_field,
        )

    def build_sentence(text: Column, index: Column) -> Column:
        return build_node(
            _digest("sentence", text), text, index, number.alias("paragraph")
        )

    def build_paragraph(sentences: Column) -> Column:
        return build_node(
            _digest("paragraph", sentences["digest"]),
            line,
            number,
            sentences.alias("sentences"),
        )

    return _let(transform(split(line, SENTENCE_BREAK), build_sentence), build_paragraph)


def _build_section_nodes(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last = paragraph["number"] == size(paragraphs) - 1
        return is_last | (paragraph["length"] == 0) | (paragraph["digest"] < "2")

    def build_section(children: Column) -> Column:
        return struct(
            _digest("section", children["digest"]).alias("digest"),
            children.alias("paragraphs"),
        )

    def slice_section(prev_end: Column, end: Column) -> Column:
        return _let(F.slice(paragraphs, prev_end + 2, end - prev_end), build_section)

    return _let(
        F.filter(paragraphs, is_section_end)["number"],
        lambda ends: transform(
            ends, lambda end, i: slice_section(coalesce(get(ends, i - 1), lit(-1)), end)
        ),
    )


def merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a text, treating null as empty. Roots are equal if and only if the texts are."""
    paragraphs = transform(split(coalesce(text, lit("")), "\n"), _build_paragraph_node)
    return _let(
        _let(paragraphs, _build_section_nodes),
        lambda sections: struct(
            _digest("text", sections["digest"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the first node for each digest not in ``other_nodes``, in order. Sorts for speed on long texts."""

    def build_entries(
        node_array: Column, position_fn: Callable[[Column], Column]
    ) -> Column:
        return transform(
            node_array,
            lambda node, i: struct(
                node["digest"].alias("digest"), position_fn(i).alias("place")
            ),
        )

    def deduplicate(merged: Column) -> Column:
        return F.filter(
            merged,
            lambda entry, i: ~entry["digest"].eqNullSafe(get(merged, i - 1)["digest"]),
        )

    merged = sort_array(
        concat(
            build_entries(other_nodes, lambda _: lit(-1)),
            build_entries(nodes, lambda i: i),
        )
    )
    return transform(
        sort_array(array_remove(_let(merged, deduplicate)["place"], -1)),
        lambda i: nodes[i],
    )


def _flatten_paragraphs(sections: Column) -> Column:
    return flatten(sections["paragraphs"])


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """Return the first occurrence of each paragraph that is in ``tree`` but not in ``other``.

    Short-circuits when the roots are equal, and only searches sections that are missing from ``other``.
    """
    candidates = _flatten_paragraphs(
        _unmatched_nodes(tree["sections"], other["sections"])
    )
    edited = _let(
        candidates,
        lambda paragraphs: _unmatched_nodes(
            paragraphs, _flatten_paragraphs(other["sections"])
        ),
    )
    return when(tree["root"] == other["root"], array()).otherwise(edited)


def _flatten_sentences(paragraphs: Column) -> Column:
    return flatten(paragraphs["sentences"])


def edited_sentences(tree: Column, other: Column) -> Column:
    """Return the first occurrence of each sentence in ``tree`` but not ``other``, searching only edited paragraphs."""
    candidates = _flatten_sentences(edited_paragraphs(tree, other))
    return _let(
        candidates,
        lambda sentences: _unmatched_nodes(
            sentences, _flatten_sentences(_flatten_paragraphs(other["sections"]))
        ),
    )


def _total_length(nodes: Column) -> Column:
    return aggregate(
        nodes["length"], lit(0).cast("long"), lambda total, length: total + length + 1
    )


def _distinct_sentence_length(tree: Column) -> Column:
    sentences = _flatten_sentences(_flatten_paragraphs(tree["sections"]))
    return _total_length(
        _let(sentences, lambda nodes: _unmatched_nodes(nodes, F.slice(nodes, 1, 0)))
    )


def sentence_similarity(tree: Column, other: Column) -> Column:
    """Compute the length-weighted Jaccard similarity (0 to 1) of the distinct sentences in two trees."""

    def compute_jaccard(edited_length: Column) -> Column:
        return (_distinct_sentence_length(tree) - edited_length) / (
            _distinct_sentence_length(other) + edited_length
        )

    return when(tree["root"] == other["root"], 1.0).otherwise(
        _let(_total_length(edited_sentences(tree, other)), compute_jaccard)
    )


def fingerprint_documents(documents_df: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each ``text`` and its root digest as ``fingerprint``, without a shuffle.

    Null text is treated as empty and produces one blank paragraph. Rows are processed independently, regardless of
    duplicates or other columns. Existing ``tree`` and ``fingerprint`` columns are replaced; all others are preserved.
    """
    return documents_df.withColumn("tree", merkle_tree("text")).withColumn(
        "fingerprint", col("tree")["root"]
    )
