"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERED = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACED_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERED.format('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
wanted AS (
    SELECT item_id, width, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM texts, (SELECT DISTINCT width FROM wanted)
),
hits AS (SELECT doc_id, item_id, unnest(range(first, first + width)) AS word FROM runs JOIN wanted USING (run)),
found AS (
    SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id::TEXT, ',' ORDER BY item_id::TEXT), '')) AS items_sha256
    FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM found
"""

NEAR_COPY_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_SPACED_WORDS.format(_LOWERED.format("text"))} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)]
    ) AS shingles
    FROM texts
),
entries AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM entries a JOIN entries b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_SPACED_WORDS.format("coalesce(text, '')")} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS first,
        unnest([words[i : i + 49] FOR i IN range(1, len(words) - 48)]) AS run
    FROM texts
),
repeats AS (SELECT doc_id, first FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run::TEXT)),
removed AS (SELECT doc_id, unnest(range(first, first + 50)) AS place FROM repeats),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
kept AS (SELECT * FROM numbered ANTI JOIN removed USING (doc_id, place))
SELECT doc_id, len(words) AS n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id) GROUP BY doc_id, n_words
"""
