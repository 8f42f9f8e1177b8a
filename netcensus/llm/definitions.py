"""DuckDB reference queries for the jobs that have an exact result. Not designed to scale."""

_SPLIT_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))
    ]) AS shingle
    FROM (SELECT doc_id, {_SPLIT_WORDS_SQL.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents)
    WHERE len(words) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM (FROM shingles JOIN sizes USING (doc_id)) a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT
    doc_id, coalesce(any_value(size), 0) AS n_shingles,
    min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL_SQL = f"""
WITH split AS MATERIALIZED (SELECT doc_id, {_SPLIT_WORDS_SQL.format("text")} AS words FROM documents),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start, unnest([
        array_to_string(words[i : i + 34], ' ') FOR i IN range(1, len(words) - 33)
    ]) AS run
    FROM split
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY run) > 1)
),
remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN remaining USING (doc_id)
"""

DOCUMENT_RULE_VERDICTS_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT
        doc_id, coalesce(text, '') AS whole, {_SPLIT_WORDS_SQL.format("text")} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF len({_SPLIT_WORDS_SQL.format("line")}) > 0] AS lines
    FROM documents
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start, unnest([
        array_to_string(words[i : i + 2], ' ') FOR i IN range(1, len(words) - 1)
    ]) AS run
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS covered
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS shifts(shift)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals,
        len([1 FOR word IN words IF NOT regexp_matches(word, '\p{{L}}')]) AS n_letterless_words,
        len([1 FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦·][\s\v]')])
            AS n_bullet_lines,
        len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')])
            AS n_ellipsis_lines,
        len([1 FOR line IN lines IF regexp_matches(line, '[.!?…。！？"''”’»)][ \t\r]*$')])
            AS n_finished_lines
    FROM split LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, (
        if(n_words < 50, 1, 0)
        + if(100 * n_repeat_words > 50 * n_words, 2, 0)
        + if(100 * n_symbols > 10 * word_chars, 4, 0)
        + if(100 * n_capitals > 50 * word_chars, 8, 0)
        + if(100 * n_letterless_words > 30 * n_words, 16, 0)
        + if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 32, 0)
        + if(100 * n_bullet_lines > 90 * n_lines, 64, 0)
        + if(100 * n_ellipsis_lines > 30 * n_lines, 128, 0)
        + if(100 * n_dup_lines > 30 * n_lines, 256, 0)
        + if(100 * n_finished_lines < 12 * n_lines, 512, 0)
        + if(n_words > 100000, 1024, 0)
    )::BIGINT AS failed_rules
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed_rules % 4 > 0 AS base_failed, failed_rules % 256 = 0 AS kept, 'standard-1' AS policy,
    failed_rules, n_lines, n_capitals, n_letterless_words, n_bullet_lines, n_ellipsis_lines,
    n_finished_lines
FROM judged
"""
