"""Reference DuckDB SQL that defines the expected results of the corpus queries in tests. Not designed to scale."""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), places AS (
  SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
), windows AS (
  SELECT *, if(place + 12 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS phrase
  FROM places
  WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
  SELECT *, coalesce(phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS repeats
  FROM windows
), kept AS (
  SELECT row_id, place, word FROM judged
  QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW)
), rests AS (
  SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (row_id)
"""

# Assumes that vec_id is unique and all vectors have the same dimension.
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
  SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS (
  SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
  WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
), reached AS (
  SELECT vec_id, vec_id AS member FROM embeddings
  UNION
  SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.member
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(member) AS component_id, vec_id = min(member) AS kept
FROM reached GROUP BY vec_id
"""
