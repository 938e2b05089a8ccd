"""DuckDB SQL for the columns of the predefined queries that don't depend on a trained model."""

WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
LOWERED_WORDS = f"""list_transform({WORDS},
    lambda w: translate(w, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"""

BASE_QUALITY_COUNTS_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content, {WORDS} AS words,
        list_filter(string_split(content, chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
repeated AS (
    SELECT doc_id, first
    FROM (
        SELECT doc_id, unnest(range(1, len(words) - 6)) AS first,
            unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS eight
        FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT first + step) AS n FROM repeated, range(8) t(step) GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)"""

JACCARD_GROUPS_SQL = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, len(shingles) AS n_shingles, shingles
    FROM (
        SELECT doc_id, list_distinct([array_to_string(words[i:i + 2], ' ')
            FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)]) AS shingles
        FROM (SELECT doc_id, {LOWERED_WORDS} AS words FROM documents))),
held AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM held x JOIN held y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY a, b, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 90 * (x.n_shingles + y.n_shingles - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL"""
