"""DuckDB reference SQL for the queries in `lists`."""

from string import ascii_lowercase, ascii_uppercase

from sitesunset.queries.common_sql import ENTRIES_CTE

READ_ID_LISTS = f"""
WITH {ENTRIES_CTE}
SELECT file_name, entry AS site_id, count(*) AS times_listed
FROM entries WHERE file_name NOT IN ('cohort', 'capped') GROUP BY ALL
"""

_CASE_FOLD_ARGS = f"'{ascii_uppercase}', '{ascii_lowercase}'"
UNKNOWN_LIST_ENTRIES = f"""
SELECT file_name, listed.site_id AS entry, times_listed, min(site.site_id) AS suggestion
FROM ({READ_ID_LISTS}) listed
LEFT JOIN site ON translate(site.site_id, {_CASE_FOLD_ARGS})
    = translate(regexp_replace(listed.site_id, '^[[:space:]]+|[[:space:]]+$', '', 'g'), {_CASE_FOLD_ARGS})
WHERE listed.site_id NOT IN (SELECT site_id FROM site)
GROUP BY ALL
"""

SKIPPED_LIST_LINES = r"""
SELECT file_name, payload AS line, count(*) AS times_listed, site_id AS meant_site_id
FROM (SELECT *, regexp_extract_all(payload, '[^[:space:]]+') AS words FROM raw_text)
LEFT JOIN site ON site_id = words[1]
WHERE words[1][1] <> '#' AND (
    file_name IN ('purge', 'undo', 'verify') AND regexp_full_match(payload, '0\r?')
    OR file_name IN ('lock', 'unlock') AND len(words) > 1
    OR file_name IN ('exempt', 'restore') AND payload[1] = ' ')
GROUP BY ALL
"""

LIST_CONFLICTS = f"""
WITH {ENTRIES_CTE}
SELECT DISTINCT entry AS site_id, one.file_name, other.file_name AS opposing_file_name
FROM entries one JOIN entries other USING (entry)
WHERE one.file_name = 'purge' AND other.file_name IN ('undo', 'exempt')
    OR one.file_name = 'lock' AND other.file_name IN ('unlock', 'restore', 'exempt')
"""
