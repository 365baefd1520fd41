"""Brute-force DuckDB SQL reference queries for near-duplicate and contamination detection."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS = rf"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
    ), shingled AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 3, 1) + 1),
            lambda n: array_to_string(words[n:n + 3], ' ')
        )) AS shingle
        FROM worded WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(*) AS size FROM shingled GROUP BY doc_id
    ), shared AS (
        SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS common
        FROM shingled a JOIN shingled b USING (shingle) GROUP BY ALL
    ), links AS (
        SELECT here, there FROM shared
        JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
        WHERE 100 * common >= 80 * (a.size + b.size - common)
    ), reached (doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, there FROM reached JOIN links ON other = here
    ), grouped AS (
        SELECT doc_id, min(other) AS component_id, count(*) AS group_size
        FROM reached GROUP BY doc_id
    )
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept,
        group_size
    FROM grouped LEFT JOIN sizes USING (doc_id)
"""

_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
    WITH worded AS (
        SELECT doc_id, {_WORDS} AS words FROM documents
    ), phrases AS (
        SELECT item_id::VARCHAR AS item, least(len(words), 10) AS width, unnest(list_transform(
            range(1, greatest(len(words) - 9, 1) + 1),
            lambda n: array_to_string(words[n:n + 9], ' ')
        )) AS phrase
        FROM (SELECT item_id, {_WORDS} AS words FROM benchmark) WHERE len(words) > 0
    ), stretches AS (
        SELECT doc_id, unnest(range(len(words) - width + 1)) AS first, unnest(list_transform(
            range(len(words) - width + 1), lambda n: array_to_string(words[n + 1:n + width], ' ')
        )) AS phrase
        FROM worded, (SELECT DISTINCT width FROM phrases)
    ), hits AS (
        SELECT doc_id, item, unnest(range(first, first + width)) AS place
        FROM stretches JOIN phrases USING (phrase)
    ), runs AS (
        SELECT doc_id, place, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
        FROM (SELECT DISTINCT doc_id, place FROM hits)
    ), marked AS (
        SELECT doc_id, sum(last - first + 1)::BIGINT AS n_hit,
            list({{'start': first::INT, 'end': (last + 1)::INT}} ORDER BY first) AS spans
        FROM (SELECT doc_id, min(place) AS first, max(place) AS last FROM runs GROUP BY doc_id, run)
        GROUP BY doc_id
    ), listed AS (
        SELECT doc_id, count(item) AS n_items, string_agg(item, ',' ORDER BY item) AS items
        FROM (SELECT DISTINCT doc_id, item FROM hits) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
        coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
        marked.n_hit IS NOT NULL AS contaminated, coalesce(spans, []) AS spans
    FROM worded LEFT JOIN marked USING (doc_id) LEFT JOIN listed USING (doc_id)
"""
