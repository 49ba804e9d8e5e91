"""DuckDB reference SQL for the queries in `retirement`."""

from sitesunset.queries.common_sql import (
    ENTRIES_CTE,
    LOGGED_PURGES_CTE,
    OWN_REALMS_CTE,
    POLICY_CTE,
    PROJECTS_CTE,
)
from sitesunset.queries.members_sql import PURGE_MEMBERS, VERIFY_PURGE
from sitesunset.queries.read_only_sql import LIST_REVOCABLE_GRANTS, RESTORE_GRANTS_BY_ID
from sitesunset.queries.trial import RUN_TIME, SNAPSHOT

DORMANT_SITES = f"""
WITH {PROJECTS_CTE}, {OWN_REALMS_CTE},
dated AS (
    SELECT site_id, title, greatest(created_on, (
        SELECT max(coalesce(record_time, arrived_at)) FROM site_record r
        WHERE r.site_id = s.site_id AND kind IN ('resource', 'message')
    )) AS last_activity
    FROM projects s
)
SELECT *, (DATE '{RUN_TIME.date()}' - last_activity::DATE)::INT AS idle_days,
    (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM site_record r
        WHERE r.site_id = s.site_id AND kind = 'resource') AS stored_bytes,
    (SELECT count(DISTINCT user_id) FROM own_realms o JOIN realm_member USING (realm_key)
        WHERE o.site_id = s.site_id AND active = '1') AS active_members
FROM dated s WHERE idle_days > 365 OR idle_days IS NULL
"""

WRITE_CHANGE_REVIEW = f"""
WITH changed AS (
    SELECT 'revoke_grants_by_id' AS job, 'realm_grant' AS table_name, 'delete' AS change, *
    FROM ({LIST_REVOCABLE_GRANTS})
    UNION ALL BY NAME
    SELECT 'restore_grants_by_id' AS job, 'realm_grant' AS table_name, 'insert' AS change, *
    FROM ({RESTORE_GRANTS_BY_ID}) WHERE restored
    UNION ALL BY NAME
    SELECT 'purge_members' AS job, replace(target, 'archive_', '') AS table_name,
        IF(target = 'site', 'unpublish', 'delete') AS change, site_id, realm_key, user_id, role_key
    FROM ({PURGE_MEMBERS}) WHERE target NOT IN ('action_log', 'archive_roster')
)
SELECT job, table_name, change, site_id, realm_id, user_id, r.term_name AS role_name,
    f.term_name AS function_name, count(*) AS row_count
FROM changed LEFT JOIN realm USING (realm_key)
LEFT JOIN auth_term r ON r.kind = 'role' AND r.term_key = role_key
LEFT JOIN auth_term f ON f.kind = 'function' AND f.term_key = function_key
GROUP BY ALL
UNION ALL
SELECT 'verify_purge', IF(finding = 'published', 'site', finding), 'finding', site_id,
    IF(finding = 'realm_member', scope_id, NULL), NULL, NULL, NULL, row_count
FROM ({VERIFY_PURGE})
"""

DELETE_RETIRED_SITES = f"""
WITH {LOGGED_PURGES_CTE},
retired AS (
    SELECT site_id FROM site
    WHERE site_id IN (SELECT site_id FROM logged_purges)
        AND site_id IN (SELECT site_id FROM site_record WHERE kind = 'delete_choice')
),
dead_realms AS (
    SELECT realm_key, realm_id FROM realm
    JOIN site ON contains(realm_id || '/', '/' || site_id || '/') AND site_id <> ''
    GROUP BY ALL HAVING bool_and(site_id IN (FROM retired))
)
SELECT table_name, scope_id, count(*) AS rows_deleted
FROM (
    SELECT 'site' AS table_name, site_id AS scope_id FROM retired
    UNION ALL SELECT 'site_user', site_id FROM retired JOIN site_user USING (site_id)
    UNION ALL SELECT 'site_page', site_id FROM retired JOIN site_page USING (site_id)
    UNION ALL SELECT 'site_tool', site_id FROM retired JOIN site_tool USING (site_id)
    UNION ALL SELECT 'realm', realm_id FROM dead_realms
    UNION ALL SELECT 'realm_member', realm_id FROM dead_realms JOIN realm_member USING (realm_key)
    UNION ALL SELECT 'realm_grant', realm_id FROM dead_realms JOIN realm_grant USING (realm_key)
)
GROUP BY ALL
"""

REINSTATE_SITES = f"""
WITH {ENTRIES_CTE}, {POLICY_CTE}, {OWN_REALMS_CTE},
listed AS (FROM site WHERE site_id IN (SELECT entry FROM entries WHERE file_name = 'undo')),
new_users AS (
    SELECT site_id, user_id FROM archive_row WHERE archive_name = 'site_user'
    EXCEPT SELECT site_id, user_id FROM site_user
),
site_members AS (
    SELECT listed.site_id, realm_key, user_id, role_key, active
    FROM archive_row ANTI JOIN realm_member USING (realm_key, user_id)
    JOIN realm USING (realm_key) JOIN listed ON starts_with(realm_id, '/site/' || listed.site_id)
    WHERE archive_name = 'realm_member' AND user_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY listed.site_id, realm_key, user_id
        ORDER BY role_key NULLS LAST, active NULLS LAST)
),
site_grants AS (
    SELECT site_id, realm_key, role_key, function_key
    FROM (
        SELECT * EXCLUDE archive_name FROM saved_policy_grants WHERE archive_name = '{SNAPSHOT}'
        EXCEPT FROM realm_grant
    )
    JOIN realm USING (realm_key) JOIN listed ON contains(realm_id, '/' || site_id)
),
writers AS (
    SELECT site_id, user_id, m.is_old AND g.is_old AS was_writer
    FROM own_realms
    JOIN (
        SELECT realm_key, user_id, role_key, active, true AS is_old FROM realm_member
        UNION ALL SELECT * EXCLUDE site_id, false FROM site_members
    ) m USING (realm_key)
    JOIN (
        SELECT *, true AS is_old FROM realm_grant
        UNION ALL SELECT * EXCLUDE site_id, false FROM site_grants
    ) g USING (realm_key, role_key)
    JOIN policy_functions USING (function_key)
    WHERE active = '1'
)
SELECT site_id,
    (SELECT count(user_id) FROM new_users WHERE site_id = l.site_id) AS site_users_restored,
    (SELECT count(*) FROM site_members WHERE site_id = l.site_id) AS members_restored,
    (SELECT count(*) FROM site_grants WHERE site_id = l.site_id) AS grants_restored,
    (SELECT count(DISTINCT user_id) FROM writers WHERE site_id = l.site_id AND was_writer)
        AS writers_before,
    (SELECT count(DISTINCT user_id) FROM writers WHERE site_id = l.site_id) AS writers_after,
    published
FROM listed l
"""
