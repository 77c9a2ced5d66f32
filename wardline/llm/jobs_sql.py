"""DuckDB reference queries for the corpus jobs that can be expressed in plain SQL."""

QUALITY_RULE_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), phrases AS (
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS 4 PRECEDING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) - 4 AS start FROM split)
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, phrase) AS times FROM phrases WHERE start >= 0
), repeated AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows WHERE times > 1)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(body, '[\pL\pM]')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_upper
    FROM split LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *, (n_words < 10)::BIGINT + 2 * (5 * n_repeat_words > n_words)::INT + 4 * (10 * n_symbols > n_words)::INT
        + 8 * (n_dup_lines >= 3 AND 10 * n_dup_lines > 3 * n_lines)::INT
        + 16 * (word_chars < 2 * n_words OR word_chars > 15 * n_words)::INT
        + 32 * (2 * n_letters < word_chars)::INT + 64 * (2 * n_upper > n_letters)::INT AS failed_bits
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_bits % 4 > 0 AS base_failed, failed_bits = 0 AS kept, failed_bits, 2 AS policy_version
FROM judged
"""
