"""DuckDB reference SQL for the queries in `patterns` that have exact results."""

from sitesunset.queries.common_sql import PROJECTS_CTE

FREQUENT_TOOL_SETS = f"""
WITH RECURSIVE {PROJECTS_CTE},
held AS (
    SELECT DISTINCT site_id, registration FROM site_tool SEMI JOIN projects USING (site_id)
    WHERE registration IS NOT NULL
),
subsets (site_id, tools) AS (
    SELECT site_id, [registration] FROM held
    UNION ALL
    SELECT site_id, list_append(tools, registration) AS grown FROM subsets JOIN held USING (site_id)
    WHERE registration > tools[-1]
    QUALIFY count(*) OVER (PARTITION BY grown) * 50 >= (SELECT count(*) FROM projects)
)
SELECT array_to_string(tools, ',') AS tool_set, len(tools)::INT AS tool_count, count(*) AS sites,
    count(*) / (SELECT count(*) FROM projects) AS support
FROM subsets WHERE len(tools) > 1 GROUP BY tools
"""

SIMILAR_ROSTERS = """
WITH rosters AS (
    SELECT *, count(*) OVER (PARTITION BY site_id) AS size
    FROM (SELECT DISTINCT site_id, user_id FROM site_user SEMI JOIN site USING (site_id))
    QUALIFY size >= 5
)
SELECT a.site_id AS site_a, b.site_id AS site_b, count(*) AS shared_users,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM rosters a JOIN rosters b ON a.user_id = b.user_id AND a.site_id < b.site_id
GROUP BY a.site_id, b.site_id, a.size, b.size
HAVING count(*) * 5 >= (a.size + b.size - count(*)) * 4
"""
