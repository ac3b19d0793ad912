"""DuckDB SQL reference implementations of selected corpus queries."""

from __future__ import annotations

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)"""

# Assumes that source values are plain lowercase hostnames.
QUALITY_VERDICTS = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, nullif(source, '') AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word, 1) OVER text || ' ' || lead(word, 2) OVER text || ' '
           || lead(word, 3) OVER text || ' ' || lead(word, 4) OVER text AS five
    FROM placed WINDOW text AS (PARTITION BY row_no ORDER BY place)),
repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS covered
    FROM (FROM windows WHERE five IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1), range(5) t(step)
    GROUP BY row_no),
outcomes AS (
    SELECT doc_id, host, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           concat_ws(',', CASE WHEN n_words < 10 THEN 'too_short' END,
                     CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repetitive' END,
                     CASE WHEN 100 * n_symbols > 25 * n_words THEN 'symbols' END) AS failed_rules
    FROM split LEFT JOIN repeats USING (row_no)),
hosts AS (
    SELECT host, count(*) AS n, count(*) FILTER (failed_rules <> '') AS failed
    FROM outcomes WHERE host IS NOT NULL GROUP BY host),
prior AS (
    SELECT mean, (spread / (mean * (1 - mean)) - chance) / (1 - chance) AS correlation,
           CASE WHEN mean > 0 AND mean < 1 AND chance < 1 AND correlation > 0
                THEN least(greatest(1 / correlation - 1, 2), 1000) ELSE 1000 END AS strength
    FROM (SELECT avg(failed / n) AS mean, var_pop(failed / n) AS spread, avg(1 / n) AS chance FROM hosts)),
verdicts AS (SELECT host, (failed + mean * strength) / (n + strength) > 0.5 AS rejected FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       failed_rules = '' AND rejected IS NOT TRUE AS kept, rejected IS TRUE AS host_rejected, failed_rules
FROM outcomes LEFT JOIN verdicts USING (host)"""
