"""Reference implementations in DuckDB SQL for the queries that have an exact result."""

from sitesunset.llm.stop_words import STOP_WORDS

_STOP_WORDS = ", ".join(f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS)
_WORD = r"'[^\x20\x09-\x0D]+'"

RULE_VERDICTS = rf"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {_WORD}) AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS five
    FROM parsed
),
repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) steps(step)
    GROUP BY doc_id
),
judged AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len([w FOR w IN words IF w IN ({_STOP_WORDS})]) AS n_stop_words,
        len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•][\s\v]')]) AS n_bullets,
        len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…) *$')]) AS n_cut_off,
        len([l FOR l IN lines IF NOT regexp_matches(l, '[\p{{Ll}}\p{{Lo}}]')]) AS n_caseless
    FROM parsed LEFT JOIN repeated USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'too_short', NULL),
        if(5 * n_repeat_words > n_words, 'repetitive', NULL),
        if(word_chars / greatest(n_words, 1) NOT BETWEEN 2 AND 15, 'odd_word_length', NULL),
        if(4 * n_symbols > n_words, 'many_symbols', NULL),
        if(n_words >= 50 AND 50 * n_stop_words < n_words, 'few_stop_words', NULL),
        if(2 * n_dup_lines > n_lines, 'duplicate_lines', NULL),
        if(10 * n_bullets > 9 * n_lines, 'bullet_list', NULL),
        if(n_words >= 50 AND 2 * n_cut_off > n_lines, 'cut_off_lines', NULL),
        if(5 * n_caseless > 4 * n_lines, 'no_lower_case', NULL)
    ) AS failed_rules
    FROM judged
)
"""

DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE parsed AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WORD}
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM parsed WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    )
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

EXACT_COPIES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
