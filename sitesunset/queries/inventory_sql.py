"""DuckDB reference SQL for the queries in `inventory`."""

from sitesunset.operators.inventory import TOOL_FAMILIES
from sitesunset.queries.common_sql import POLICY_CTE, PROJECTS_CTE
from sitesunset.queries.trial import CUSTOM_TOOL_FAMILIES

_MEMBER_ROWS = "(SELECT count(*) FROM site_user u WHERE u.site_id = s.site_id)"
_RESOURCE_BYTES = """(SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM site_record r
    WHERE r.site_id = s.site_id AND kind = 'resource')"""
_MAIL_COUNT = "(SELECT count(*) FROM site_record r WHERE r.site_id = s.site_id AND kind = 'message')"
_TOOL_FLAGS = ",\n".join(
    f"site_id IN (SELECT site_id FROM site_tool WHERE starts_with(registration, '{prefix}')) {name}"
    for name, prefix in TOOL_FAMILIES.items()
)

SITE_INVENTORY = f"""
WITH {PROJECTS_CTE}
SELECT title, site_id, site_type,
    (SELECT min(mail_alias) FROM site_record r WHERE r.site_id = s.site_id AND kind = 'alias')
        AS site_alias,
    {_MEMBER_ROWS} AS member_count, {_RESOURCE_BYTES} AS resource_size, {_MAIL_COUNT} AS emailmessage_count,
    {_TOOL_FLAGS}
FROM projects s
"""

INVENTORY_FLAG_COVERAGE = f"""
WITH {PROJECTS_CTE},
flags (flag, start) AS (VALUES {", ".join(map(str, (TOOL_FAMILIES | CUSTOM_TOOL_FAMILIES).items()))}),
held AS (FROM site_tool SEMI JOIN projects USING (site_id) WHERE registration IS NOT NULL),
counted AS (SELECT registration, count(DISTINCT site_id) AS sites FROM held GROUP BY ALL)
SELECT flag, registration, coalesce(sites, 0) AS sites,
    CASE WHEN flag IS NOT NULL THEN
        (SELECT count(DISTINCT site_id) FROM held h WHERE starts_with(h.registration, start))
    END AS flagged_sites
FROM flags FULL JOIN counted ON starts_with(registration, start)
"""

SITE_FOOTPRINT_ROLLUP = f"""
SELECT CASE grouping(site_type, published) WHEN 0 THEN 'type_published' WHEN 1 THEN 'type'
        ELSE 'total' END AS grain,
    site_type, published, count(*) AS sites, coalesce(sum(members), 0)::BIGINT AS member_rows,
    coalesce(sum(bytes), 0)::BIGINT AS resource_bytes, coalesce(sum(mails), 0)::BIGINT AS messages
FROM (SELECT *, {_MEMBER_ROWS} AS members, {_RESOURCE_BYTES} AS bytes, {_MAIL_COUNT} AS mails FROM site s)
GROUP BY ROLLUP (site_type, published)
"""

LARGEST_SITES = f"""
SELECT site_type,
    row_number() OVER (PARTITION BY site_type ORDER BY resource_bytes DESC, site_id)::INT
        AS size_rank,
    site_id, resource_bytes,
    resource_bytes / sum(resource_bytes) OVER (PARTITION BY site_type) AS share_of_type
FROM (SELECT *, {_RESOURCE_BYTES} AS resource_bytes FROM site s)
WHERE site_type IS NOT NULL AND resource_bytes > 0
QUALIFY size_rank <= 20
"""

TOOL_ADOPTION = """
SELECT site_type, registration, count(*) AS placements, count(DISTINCT site_id) AS sites,
    count(*) FILTER (tools = 1) AS sole_tool_sites,
    count(DISTINCT site_id) / any_value(of_type) AS site_share
FROM (SELECT *, count(*) OVER (PARTITION BY site_type) AS of_type FROM site)
JOIN (SELECT *, count(*) OVER (PARTITION BY site_id) AS tools FROM site_tool) USING (site_id)
WHERE site_type IS NOT NULL AND registration IS NOT NULL
GROUP BY site_type, registration
"""

ASSIGN_MAIL_ALIASES = """
WITH claims AS (
    SELECT DISTINCT
        translate(mail_alias, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        site_id,
        (SELECT count(*) FROM site_record WHERE kind = 'message' AND site_id = a.site_id) AS mails
    FROM site_record a SEMI JOIN site USING (site_id) WHERE kind = 'alias' AND mail_alias <> ''
)
SELECT folded AS mail_alias, site_id, mails, count(*) OVER (PARTITION BY folded) AS sites,
    row_number() OVER (PARTITION BY folded ORDER BY mails DESC, site_id) = 1 AS keeps_alias
FROM claims
"""

RETYPE_SINGLE_TOOL_SITES = """
SELECT site_id, title, IF(retyped, 'evaluation', site_type) AS site_type, published, created_on,
    retyped
FROM (
    SELECT *, (site_type = 'project' AND ['lms.rsf.evaluation'] IS NOT DISTINCT FROM (
        SELECT list(registration) FROM site_tool t WHERE t.site_id = s.site_id)) IS TRUE AS retyped
    FROM site s
)
"""

WORKSPACE_OWNERS = """
SELECT site_id, user_id, eid,
    CASE WHEN site_id = '~' || user_id AND site_id = '~' || eid THEN 'both'
        WHEN site_id = '~' || user_id THEN 'user_id' WHEN site_id = '~' || eid THEN 'eid'
        ELSE 'none' END AS matched_by
FROM site LEFT JOIN user_id_map ON site_id = '~' || user_id OR site_id = '~' || eid
WHERE site_type = 'myworkspace'
"""

MATCH_REALMS = "\nUNION ALL\n".join(
    f"SELECT '{mode}' AS match_mode, site_id, realm_key FROM site JOIN realm ON {join_condition} "
    "WHERE site_id <> ''"
    for mode, join_condition in {
        "exact": "realm_id = '/site/' || site_id",
        "tail": "realm_id[7:] = site_id",
        "prefix": "starts_with(realm_id, '/site/' || site_id)",
        "slash": "contains(realm_id, '/' || site_id)",
        "contains": "contains(realm_id, site_id)",
    }.items()
)

_PARENT_KEY_QUERIES = {
    "site_id": "SELECT site_id FROM site",
    "page_id": "SELECT page_id FROM site_page",
    "user_id": "SELECT user_id FROM user_id_map",
    "realm_key": "SELECT realm_key FROM realm",
    "role_key": "SELECT term_key FROM auth_term WHERE kind = 'role'",
    "function_key": "SELECT term_key FROM auth_term WHERE kind = 'function'",
}
DANGLING_REFERENCES = "\nUNION ALL\n".join(
    f"SELECT '{table}.{column}' AS link, {column}::VARCHAR AS missing_value, count(*) AS row_count "
    f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({_PARENT_KEY_QUERIES[column]}) GROUP BY ALL"
    for table, columns in {
        "site_user": ["site_id", "user_id"],
        "site_page": ["site_id"],
        "site_tool": ["site_id", "page_id"],
        "site_record": ["site_id"],
        "realm_member": ["user_id", "realm_key", "role_key"],
        "realm_grant": ["realm_key", "role_key", "function_key"],
    }.items()
    for column in columns
)

ORPHAN_REALMS = f"""
WITH {POLICY_CTE}
SELECT realm_key, realm_id,
    (SELECT count(*) FROM realm_member m WHERE m.realm_key = r.realm_key) AS member_rows,
    (SELECT count(*) FROM policy_grants g WHERE g.realm_key = r.realm_key) AS write_grant_rows
FROM realm r
WHERE NOT EXISTS (FROM site WHERE site_id <> '' AND contains(realm_id, site_id))
"""
