"""DuckDB reference SQL for the queries in `rollout`."""

from sitesunset.queries.common_sql import ENTRIES_CTE, PROPERTIES_CTE
from sitesunset.queries.trial import COHORT_TOOL, MIGRATION_TOOL

_BASE_CTE = f"""
WITH {ENTRIES_CTE}, {PROPERTIES_CTE},
cohort AS (SELECT entry FROM entries WHERE file_name = 'cohort'),
reverted_users AS (FROM user_id_map WHERE eid IN (FROM cohort) OR user_id IN (FROM cohort)),
reverted_sites AS (SELECT '~' || user_id FROM reverted_users),
pages_0 AS (SELECT page_id, site_id, title FROM site_page),
tools_0 AS (SELECT tool_id, page_id, site_id, registration, title FROM site_tool),
sources_0 AS (SELECT site_id, tool_id, prop_value FROM properties WHERE prop_name = 'source')"""

_IS_PLACEMENT = "title = 'Migration' AND registration = 'lms.iframe'"
_ALL_USERS = "user_id_map"
_COHORT_USERS = "user_id_map WHERE eid IN (FROM cohort)"


def _build_rollout_cte(step: int, users: str, url: str) -> str:
    """Build CTEs for the inserted rows and resulting tables of rollout number `step`.

    The literal `new` is a placeholder for any generated ID.
    """
    pages, tools, sources = (
        f"{name}_{step - 1}" for name in ("pages", "tools", "sources")
    )
    return f""",
new_pages_{step} AS (
    SELECT 'new' AS page_id, site_id, 'Migration' AS title FROM site
    WHERE site_type = 'myworkspace'
        AND site_id IN (SELECT '~' || user_id FROM {users} UNION SELECT '~' || eid FROM {users})
        AND site_id NOT IN (SELECT site_id FROM {pages} WHERE title = 'Migration')
),
pages_{step} AS (FROM {pages} UNION ALL FROM new_pages_{step}),
new_tools_{step} AS (
    SELECT 'new' AS tool_id, page_id, site_id, 'lms.iframe' AS registration, title
    FROM (
        FROM {pages} WHERE title = 'Migration'
            AND page_id NOT IN (SELECT page_id FROM {tools} WHERE title = 'Migration')
        UNION ALL FROM new_pages_{step}
    )
),
tools_{step} AS (FROM {tools} UNION ALL FROM new_tools_{step}),
linked_{step} AS (
    FROM tools_{step} WHERE {_IS_PLACEMENT}
        AND site_id NOT IN (SELECT site_id FROM {sources} WHERE starts_with(prop_value, '{url}'))
),
sources_{step} AS (FROM {sources} UNION ALL SELECT site_id, tool_id, '{url}' FROM linked_{step})"""


_ADDITIONS = """
SELECT 'page' AS added, site_id, page_id AS page_ref, NULL::VARCHAR AS tool_ref FROM new_pages_1
UNION ALL SELECT 'tool', site_id, page_id, tool_id FROM new_tools_1
UNION ALL SELECT 'property', site_id, page_id, tool_id FROM linked_1
"""

# These two queries omit the generated IDs, since any unused ID is valid.
ADDITIONS_FOR_ALL_USERS = (
    _BASE_CTE + _build_rollout_cte(1, _ALL_USERS, MIGRATION_TOOL.url) + _ADDITIONS
)
ADDITIONS_FOR_COHORT = (
    _BASE_CTE + _build_rollout_cte(1, _COHORT_USERS, COHORT_TOOL.url) + _ADDITIONS
)

_INSTALLS = """site_tool JOIN user_id_map ON (site_id = '~' || eid OR site_id = '~' || user_id)
    AND registration = 'lms.iframe' AND contains(title, 'Migration')"""

FIND_TOOL_INSTALLS = f"SELECT site_id, tool_id, page_id, user_id FROM {_INSTALLS}"

FIND_COHORT_TOOL_INSTALLS = f"""{_BASE_CTE}
SELECT tool_id, page_id, site_id, registration, page_order, title, layout_hints, eid, user_id
FROM {_INSTALLS} JOIN cohort ON entry = eid
"""

REVERT_TOOL = f"""{_BASE_CTE}
FROM (
    SELECT 'property' AS removed, site_id, tool_id AS row_id, prop_value FROM sources_0
    WHERE starts_with(prop_value, '{COHORT_TOOL.url}')
    UNION ALL SELECT 'tool', site_id, tool_id, NULL FROM site_tool WHERE {_IS_PLACEMENT}
    UNION ALL SELECT 'page', site_id, page_id, NULL FROM site_page WHERE title = 'Migration'
)
WHERE site_id IN (FROM reverted_sites)
"""

ROLLOUT_REVERT_LEFTOVERS = f"""{_BASE_CTE}
{_build_rollout_cte(1, _ALL_USERS, MIGRATION_TOOL.url)}
{_build_rollout_cte(2, _COHORT_USERS, COHORT_TOOL.url)},
things (site_id, thing, revertible) AS (
    SELECT site_id, 'page', true FROM pages_2 WHERE title = 'Migration'
    UNION ALL
    SELECT site_id, 'tool', ({_IS_PLACEMENT}) IS TRUE FROM tools_2 WHERE title = 'Migration'
    UNION ALL
    SELECT site_id, 'source', starts_with(prop_value, '{COHORT_TOOL.url}') FROM sources_2
    WHERE starts_with(prop_value, '{MIGRATION_TOOL.url}')
)
SELECT site_id, count(*) FILTER (thing = 'page') AS pages_left,
    count(*) FILTER (thing = 'tool') AS tools_left,
    count(*) FILTER (thing = 'source') AS sources_left
FROM things
WHERE NOT (revertible AND site_id IN (FROM reverted_sites))
    AND site_id IN (FROM reverted_sites UNION SELECT '~' || eid FROM reverted_users)
GROUP BY site_id
"""

_MOVED_PAGES_CTE = """
WITH moved AS (
    SELECT page_id, site_id, title, site_order AS old_order,
        CASE WHEN title = 'Migration' THEN 2
            WHEN title <> 'Migration' AND site_order = 2
                AND site_id IN (SELECT site_id FROM site_page WHERE title = 'Migration') THEN 3
            ELSE site_order END AS new_order
    FROM site_page
)"""

REPOSITION_PAGE = (
    f"{_MOVED_PAGES_CTE} SELECT * FROM moved WHERE old_order IS DISTINCT FROM new_order"
)

PAGE_POSITION_CLASHES = f"""{_MOVED_PAGES_CTE}
SELECT site_id, new_order AS site_order,
    (SELECT count(*) FROM site_page p WHERE p.site_id = m.site_id AND p.site_order = m.new_order)
        AS pages_before,
    count(*) AS pages_after
FROM moved m WHERE new_order IS NOT NULL GROUP BY site_id, new_order HAVING count(*) > 1
"""

ROLLOUT_COVERAGE = f"""{_BASE_CTE}
SELECT *, CASE WHEN page_count + tool_count + linked_count = 0 THEN 'absent'
    WHEN page_count > 1 OR tool_count > 1 OR linked_count > 1 THEN 'doubled'
    WHEN page_count + tool_count + linked_count = 3 THEN 'complete'
    ELSE 'partial' END AS install_state
FROM (
    SELECT site_id,
        (SELECT count(*) FROM site_page p WHERE p.site_id = s.site_id AND title = 'Migration')
            AS page_count,
        (SELECT count(*) FROM site_tool t WHERE t.site_id = s.site_id AND {_IS_PLACEMENT})
            AS tool_count,
        (SELECT count(*) FROM site_tool t WHERE t.site_id = s.site_id AND {_IS_PLACEMENT}
            AND tool_id IN (
                SELECT tool_id FROM sources_0 WHERE starts_with(prop_value, '{MIGRATION_TOOL.url}')
            )) AS linked_count
    FROM site s WHERE site_type = 'myworkspace'
)
"""

REMOVE_DOUBLE_INSTALLS = f"""
WITH workspaces AS (SELECT site_id FROM site WHERE site_type = 'myworkspace'),
pages AS (FROM site_page JOIN workspaces USING (site_id) WHERE title = '{MIGRATION_TOOL.title}'),
installs AS (
    SELECT *,
        row_number() OVER (PARTITION BY site_id ORDER BY off_page, links = 0, tool_id) AS place
    FROM (
        SELECT site_id, tool_id, coalesce(len(tool_properties), 0) AS properties,
            coalesce(len([p FOR p IN tool_properties IF p.prop_name = 'source'
                AND starts_with(p.prop_value, '{MIGRATION_TOOL.url}')]), 0) AS links,
            page_id NOT IN (SELECT page_id FROM pages WHERE site_id = t.site_id) AS off_page
        FROM site_tool t JOIN workspaces USING (site_id)
        WHERE title = '{MIGRATION_TOOL.title}' AND registration = '{MIGRATION_TOOL.registration}'
    )
),
judged_pages AS (
    SELECT site_id, page_id, page_id IN (
        SELECT page_id FROM site_tool ANTI JOIN (FROM installs WHERE place > 1) USING (tool_id)
    ) AS occupied
    FROM pages
)
SELECT 'tool' AS removed, site_id, tool_id AS row_id, properties AS properties_removed
FROM installs WHERE place > 1
UNION ALL
SELECT 'links', site_id, tool_id, links - 1 FROM installs WHERE place = 1 AND links > 1
UNION ALL
SELECT 'page', site_id, page_id, 0 FROM judged_pages
WINDOW site AS (PARTITION BY site_id)
QUALIFY NOT occupied AND (bool_or(occupied) OVER site OR page_id > min(page_id) OVER site)
"""
