"""Headline text reports: style trends, distinctive terms, term bursts and search."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    ln,
    median,
    row_number,
    size,
    try_divide,
)

from ledeline.functions.links import role_rank, role_name
from ledeline.functions.text import is_all_caps, strip_whitespace, tokenize
from ledeline.functions.times import half_year_index, half_year_label
from ledeline.operators.ordering import top_n_per_group
from ledeline.workspace import materialize

# Round scores to this many decimals when ranking, so floating-point summation order cannot change the result.
_RANKING_DECIMALS = 6

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
_BM25_K1 = 1.2
_BM25_B = 0.75


def distinct_headlines(links: DataFrame) -> DataFrame:
    """Return each distinct non-empty headline with its first and last seen timestamps."""
    by_headline = links.where(col("hed") != "").groupBy("hed")
    return by_headline.agg(
        F.min("page_dt").alias("first_seen"), F.max("page_dt").alias("last_seen")
    )


def _headlines_per_term(headlines: DataFrame, period_col: str) -> DataFrame:
    terms = headlines.select(
        period_col, explode_outer(array_distinct(tokenize(col("hed")))).alias("term")
    )
    return (
        terms.dropna(subset="term")
        .groupBy(period_col, "term")
        .agg(count("*").alias("headlines"))
    )


def headline_style_trend(links: DataFrame) -> DataFrame:
    """Compute length and all-caps, ellipsis and question shares of distinct headlines by half-year and role."""
    half_year = half_year_index(col("page_dt")).alias("half")
    rank = role_rank().alias("rank")
    hed = col("hed")
    non_blank_headlines = (
        links.where(hed.rlike(r"[^ \t\r\n]")).select(half_year, rank, hed).distinct()
    )
    return (
        non_blank_headlines.withColumn("hed", strip_whitespace(hed))
        .distinct()
        .groupBy(
            half_year_label(col("half")).alias("year_half"),
            role_name(col("rank")).alias("role"),
        )
        .agg(
            count("*").alias("headlines"),
            avg(F.length(hed)).alias("mean_length"),
            median(F.length(hed)).alias("median_length"),
            avg(is_all_caps(hed).cast("int")).alias("all_caps_share"),
            avg(hed.endswith("...").cast("int")).alias("ellipsis_share"),
            avg(hed.contains("?").cast("int")).alias("question_share"),
        )
    )


def distinctive_terms(links: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` terms per half-year by TF-IDF, treating each half-year as a document."""
    headlines = (
        links.where(col("hed") != "")
        .select(half_year_index(col("page_dt")).alias("half"), "hed")
        .distinct()
    )
    term_counts = materialize(_headlines_per_term(headlines, "half"))
    n_half_years = term_counts.select(count_distinct("half")).scalar()
    with_doc_freq = term_counts.withColumn(
        "half_years", count("*").over(Window.partitionBy("term")).cast("int")
    )
    scored = with_doc_freq.withColumn(
        "score", col("headlines") * ln((1 + n_half_years) / col("half_years"))
    )
    top_terms = top_n_per_group(
        scored,
        ["half"],
        [F.round("score", _RANKING_DECIMALS).desc(), "term"],
        n,
        "term_rank",
    )
    return top_terms.select(
        half_year_label(col("half")).alias("year_half"),
        "term_rank",
        "term",
        "headlines",
        "half_years",
        "score",
    )


def term_bursts(
    links: DataFrame, base_days: int = 7, min_headlines: int = 5, min_ratio: int = 5
) -> DataFrame:
    """Find days on which a term's share of new headlines is at least ``min_ratio`` times its baseline share.

    The baseline is the previous ``base_days`` days that have new headlines, regardless of calendar gaps.
    """
    headlines = materialize(
        distinct_headlines(links).select(
            "hed", col("first_seen").cast("date").alias("page_day")
        )
    )
    day_window = Window.orderBy("page_day")
    daily_totals = headlines.groupBy("page_day").agg(count("*").alias("day_total"))
    daily_totals = daily_totals.withColumns(
        {
            "day_number": row_number().over(day_window),
            "base_total": F.sum("day_total").over(
                day_window.rowsBetween(-base_days, -1)
            ),
        }
    )
    base_window = (
        Window.partitionBy("term").orderBy("day_number").rangeBetween(-base_days, -1)
    )
    term_counts = _headlines_per_term(headlines, "page_day").join(
        broadcast(daily_totals), "page_day"
    )
    term_counts = term_counts.withColumn(
        "base_headlines", coalesce(F.sum("headlines").over(base_window), lit(0))
    )
    numerator = col("headlines").cast("decimal(18,0)") * (col("base_total") + 1)
    denominator = col("day_total").cast("decimal(18,0)") * (col("base_headlines") + 1)
    return term_counts.where(
        (col("headlines") >= min_headlines) & (numerator >= denominator * min_ratio)
    ).select(
        "page_day",
        "term",
        "headlines",
        "day_total",
        "base_headlines",
        "base_total",
        (numerator.cast("double") / denominator.cast("double")).alias("ratio"),
    )


def search_headlines(links: DataFrame, query: str, n: int = 100) -> DataFrame:
    """Return the top ``n`` distinct headlines for ``query`` by BM25 score, with first and last seen timestamps."""
    query_terms = (
        links.sparkSession.sql("SELECT 1")
        .select(array_distinct(tokenize(lit(query))))
        .first()[0]
    )
    length = size("words")
    term_counts = array(
        *[length - size(array_remove("words", term)) for term in query_terms]
    ).cast("array<int>")
    tokenized = distinct_headlines(links).withColumn("words", tokenize(col("hed")))
    headlines = materialize(
        tokenized.withColumns({"length": length, "repeats": term_counts}).drop("words")
    )

    term_freqs = [col("repeats")[i] for i in range(len(query_terms))]
    corpus_stats = headlines.agg(
        count("*"), avg("length"), *[count_if(tf > 0) for tf in term_freqs]
    )
    n_docs, mean_length, *doc_freqs = corpus_stats.first()
    length_norm = _BM25_K1 * (
        1 - _BM25_B + _BM25_B * try_divide("length", lit(mean_length or 0.0))
    )
    score = lit(0.0)
    for tf, doc_freq in zip(term_freqs, doc_freqs):
        idf = math.log(1 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        score += idf * (_BM25_K1 + 1) * tf / (tf + length_norm)

    sort_order = [F.round("score", _RANKING_DECIMALS).desc(), "hed"]
    hits = (
        headlines.where(array_max("repeats") > 0)
        .withColumn("score", score)
        .orderBy(*sort_order)
        .limit(n)
    )
    return hits.select(
        row_number().over(Window.orderBy(*sort_order)).alias("hit_rank"),
        "hed",
        "score",
        "first_seen",
        "last_seen",
    )
