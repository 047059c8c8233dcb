"""DuckDB SQL reference implementations of selected queries, used as test oracles and not designed to scale."""

from string import ascii_lowercase, ascii_uppercase

from vigia.llm.corpus import WORD

_LOWER = f"translate(coalesce({{}}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = f"regexp_extract_all({_LOWER.format('text')}, '{WORD}')"

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 13) AS span FROM benchmark),
windows AS (
    SELECT item_id, span, unnest([array_to_string(words[i + 1 : i + span], ' ') FOR i IN range(len(words) - span + 1)])
        AS phrase
    FROM items WHERE span > 0
),
places AS (
    SELECT doc_id, unnest(range(len(words) - span + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + span], ' ') FOR i IN range(len(words) - span + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT span FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + span)) AS word FROM places JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS words_hit, count(DISTINCT item_id) AS items_hit,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_list
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(items_hit, 0) AS n_items,
    sha256(coalesce(item_list, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

# Covers the ``license_findings`` columns that depend only on the three license name templates.
LICENSE_NAME_PLACES = f"""
WITH texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
names(label, phrase) AS (
    VALUES ('mit', ['mit', 'license']), ('apache', ['apache', 'license']), ('gpl', ['general', 'public', 'license'])
),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase]) AS start
    FROM texts, names WHERE list_contains(words, 'license')
)
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id) GROUP BY ALL
"""

REPEATED_LINE_COUNTS = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS line_key
    FROM numbered
),
judged AS (SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""
