"""DuckDB reference SQL for the queries in `members`."""

from sitesunset.queries.common_sql import (
    ENTRIES_CTE,
    LOGGED_PURGES_CTE,
    MANAGERS_CTE,
    OWN_REALMS_CTE,
    POLICY_CTE,
    PROJECTS_CTE,
)


def _build_scope_cte(list_name: str, predicate: str = "true") -> str:
    return f"""
WITH {ENTRIES_CTE}, {OWN_REALMS_CTE},
listed AS (SELECT entry AS site_id FROM entries WHERE file_name = '{list_name}' AND {predicate}),
hit_realms AS (
    SELECT DISTINCT * FROM realm JOIN listed ON starts_with(realm_id, '/site/' || site_id)
),
hit_users AS (FROM site_user WHERE site_id IN (FROM listed)),
hit_members AS (FROM realm_member WHERE realm_key IN (SELECT realm_key FROM hit_realms)),
roster AS (
    SELECT site_id, eid AS user_id, term_name AS role_name
    FROM own_realms JOIN realm_member USING (realm_key) JOIN user_id_map USING (user_id)
    JOIN auth_term ON term_key = role_key AND kind = 'role'
    WHERE site_id IN (FROM listed)
)"""


PURGE_MEMBERS = f"""{_build_scope_cte("purge")}
SELECT target, site_id, realm_key, user_id, role_key, role_name, permission, active, provided
FROM (
    SELECT 'action_log' AS target, * FROM listed
    UNION ALL BY NAME SELECT 'archive_roster' AS target, * FROM roster
    UNION ALL BY NAME SELECT 'archive_site_user' AS target, * FROM hit_users
    UNION ALL BY NAME SELECT 'archive_realm_member' AS target, * FROM hit_members
    UNION ALL BY NAME SELECT 'site' AS target, site_id FROM site WHERE site_id IN (FROM listed)
)
"""

RESTORE_MEMBERS = f"""{_build_scope_cte("undo")}
SELECT target, site_id, realm_key, user_id, permission, role_key, active, provided
FROM (
    SELECT archive_name AS target, site_id, user_id, permission
    FROM archive_row ANTI JOIN site_user USING (site_id, user_id)
    WHERE archive_name = 'site_user' AND site_id IN (FROM listed) AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id, user_id ORDER BY permission NULLS LAST) = 1
    UNION ALL BY NAME
    SELECT archive_name AS target, realm_key, user_id, role_key, active, provided
    FROM archive_row ANTI JOIN realm_member USING (realm_key, user_id)
    WHERE archive_name = 'realm_member' AND user_id IS NOT NULL
        AND realm_key IN (SELECT realm_key FROM hit_realms)
    QUALIFY 1 = row_number() OVER (PARTITION BY realm_key, user_id
        ORDER BY role_key NULLS LAST, active NULLS LAST, provided NULLS LAST)
)
"""

UNDO_READINESS = f"""{_build_scope_cte("undo")},
old_users AS (SELECT site_id, user_id FROM archive_row WHERE archive_name = 'site_user'),
old_members AS (
    SELECT h.site_id, realm_key, user_id FROM hit_realms h JOIN archive_row USING (realm_key)
    WHERE archive_name = 'realm_member'
),
lost_users AS (SELECT DISTINCT * FROM old_users ANTI JOIN site_user USING (site_id, user_id)),
lost_members AS (
    SELECT DISTINCT * FROM old_members ANTI JOIN realm_member USING (realm_key, user_id)
)
SELECT *, CASE WHEN returning_users + returning_members > 0 THEN 'ready'
    WHEN archived_users + archived_members > 0 THEN 'nothing_missing'
    ELSE 'nothing_archived' END AS verdict
FROM (
    SELECT DISTINCT site_id,
        (SELECT count(*) FROM old_users WHERE site_id = l.site_id) AS archived_users,
        (SELECT count(user_id) FROM lost_users WHERE site_id = l.site_id) AS returning_users,
        (SELECT count(*) FROM old_members WHERE site_id = l.site_id) AS archived_members,
        (SELECT count(user_id) FROM lost_members WHERE site_id = l.site_id) AS returning_members
    FROM listed l
)
"""

VERIFY_PURGE = f"""{_build_scope_cte("verify")}
SELECT 'site_user' AS finding, site_id, site_id AS scope_id, count(*) AS row_count
FROM hit_users GROUP BY site_id
UNION ALL
SELECT 'realm_member', realm_id[7:], realm_id, count(*)
FROM realm JOIN realm_member USING (realm_key) WHERE realm_id[7:] IN (FROM listed) GROUP BY realm_id
UNION ALL
SELECT 'published', site_id, site_id, 1 FROM site WHERE published = 1 AND site_id IN (FROM listed)
"""

PURGE_COLLATERAL = f"""{_build_scope_cte("purge")}
SELECT s.site_id, l.site_id AS listed_id,
    (SELECT count(DISTINCT user_id) FROM own_realms o JOIN realm_member USING (realm_key)
        WHERE o.site_id = s.site_id) AS users_lost
FROM site s JOIN (SELECT DISTINCT * FROM listed) l ON starts_with(s.site_id, l.site_id)
WHERE s.site_id NOT IN (FROM listed)
"""

PURGE_COMPLIANCE = f"""
WITH {LOGGED_PURGES_CTE}
SELECT *, site_user_rows = 0 AND member_rows = 0 AND NOT still_published AS is_clean
FROM (
    SELECT *, (SELECT count(*) FROM site_user u WHERE u.site_id = p.site_id) AS site_user_rows,
        (SELECT count(*) FROM realm JOIN realm_member USING (realm_key)
            WHERE starts_with(realm_id || '/', '/site/' || nullif(p.site_id, '') || '/')
        ) AS member_rows,
        site_id IN (SELECT site_id FROM site WHERE published = 1) AS still_published
    FROM logged_purges p
)
"""

EXPORT_SITE_ROSTERS = f"""
WITH {PROJECTS_CTE}, {OWN_REALMS_CTE}
SELECT DISTINCT site_id, eid, term_name AS role_name
FROM projects JOIN own_realms USING (site_id) JOIN realm_member USING (realm_key)
JOIN user_id_map USING (user_id) JOIN auth_term ON term_key = role_key AND kind = 'role'
WHERE active = '1'
"""

CAP_MEMBERSHIPS = f"""
WITH {ENTRIES_CTE}, {OWN_REALMS_CTE},
held AS (
    SELECT entry AS user_id, count(DISTINCT realm_key) AS realms_before,
        coalesce(list_sort(list(DISTINCT realm_key) FILTER (site_type = 'project'))[:12], [])
            AS kept
    FROM entries LEFT JOIN realm_member ON entry = user_id
    LEFT JOIN own_realms USING (realm_key) LEFT JOIN site USING (site_id)
    WHERE file_name = 'capped' GROUP BY entry
)
SELECT user_id, realms_before, len(kept) AS realms_kept,
    realms_before - len(kept) AS realms_dropped, kept AS kept_realm_keys
FROM held
"""

MEMBERSHIP_MISMATCHES = f"""
WITH {OWN_REALMS_CTE},
copies AS (SELECT site_id, user_id FROM site_user SEMI JOIN site USING (site_id)),
members AS (SELECT site_id, user_id, active FROM own_realms JOIN realm_member USING (realm_key)),
anyone AS (SELECT site_id, user_id FROM members),
active AS (SELECT site_id, user_id FROM members WHERE active = '1')
SELECT *, 'missing_site_user' AS problem FROM (FROM active EXCEPT FROM copies)
UNION ALL SELECT *, 'inactive_member' FROM (FROM copies INTERSECT FROM anyone EXCEPT FROM active)
UNION ALL SELECT *, 'no_membership' FROM (FROM copies EXCEPT FROM anyone)
"""

RESYNC_SITE_USERS = f"""
WITH {MANAGERS_CTE},
active AS (
    SELECT DISTINCT site_id, user_id FROM own_realms JOIN realm_member USING (realm_key)
    WHERE active = '1'
)
SELECT 'deleted' AS change, * FROM site_user
SEMI JOIN site USING (site_id) ANTI JOIN active USING (site_id, user_id)
UNION ALL
SELECT 'inserted', site_id, user_id,
    IF(EXISTS (FROM managers WHERE site_id = a.site_id AND user_id = a.user_id), -1, 1)
FROM active a ANTI JOIN site_user USING (site_id, user_id)
"""

RETIRE_REQUESTED_SITES = f"""
WITH {ENTRIES_CTE}, {POLICY_CTE},
retired AS (
    SELECT site_id FROM site
    INTERSECT SELECT site_id FROM site_record WHERE kind = 'delete_choice'
    INTERSECT SELECT site_id FROM site_record WHERE kind = 'migration' AND status = 'ok'
    EXCEPT SELECT entry FROM entries WHERE file_name = 'exempt'
),
near AS (FROM retired JOIN realm ON contains(realm_id, site_id) WHERE site_id <> ''),
purged AS (FROM near WHERE starts_with(realm_id, '/site/' || site_id))
SELECT site_id,
    (SELECT count(*) FROM near n JOIN policy_grants USING (realm_key)
        WHERE n.site_id = r.site_id AND contains(realm_id, '/' || n.site_id)) AS grants_revoked,
    (SELECT count(*) FROM site_user u WHERE u.site_id = r.site_id) AS site_users_archived,
    (SELECT count(*) FROM purged p JOIN realm_member USING (realm_key)
        WHERE p.site_id = r.site_id) AS members_archived,
    (SELECT count(*) FROM near n JOIN realm_member USING (realm_key)
        WHERE n.site_id = r.site_id AND realm_id[7:] = n.site_id
            AND realm_key NOT IN (SELECT realm_key FROM purged)) AS residual_members
FROM retired r
"""

RESUME_MEMBER_PURGE = f"""{_build_scope_cte("purge")}
SELECT site_id, count(*) AS log_rows,
    (SELECT count(*) FROM roster r WHERE r.site_id = l.site_id) AS roster_rows,
    (SELECT count(*) FROM hit_users u WHERE u.site_id = l.site_id) AS site_user_rows,
    (SELECT count(*) FROM hit_realms h JOIN realm_member USING (realm_key)
        WHERE h.site_id = l.site_id) AS member_rows,
    0::BIGINT AS rows_left
FROM listed l GROUP BY site_id
"""

_IS_DELETION_REQUESTED = (
    "entry IN (SELECT site_id FROM site_record WHERE kind = 'delete_choice')"
)

WITHDRAW_UNREQUESTED_SITES = f"""{_build_scope_cte("purge", _IS_DELETION_REQUESTED)},
first_listed AS (SELECT DISTINCT entry AS site_id FROM entries WHERE file_name = 'purge'),
matching_members AS (
    SELECT site_id, realm_key IN (SELECT realm_key FROM hit_realms) AS purged
    FROM first_listed JOIN realm ON starts_with(realm_id, '/site/' || site_id)
    JOIN realm_member USING (realm_key)
)
SELECT site_id,
    (SELECT count(*) FROM listed l WHERE l.site_id = f.site_id) AS log_rows,
    (SELECT count(*) FROM roster r WHERE r.site_id = f.site_id) AS roster_rows,
    (SELECT count(*) FROM hit_users u WHERE u.site_id = f.site_id) AS site_user_rows,
    (SELECT count(*) FROM matching_members m WHERE m.site_id = f.site_id AND purged) AS member_rows,
    (SELECT count(*) FROM matching_members m WHERE m.site_id = f.site_id AND NOT purged)
        + (SELECT count(*) FROM site_user u ANTI JOIN listed USING (site_id)
            WHERE u.site_id = f.site_id) AS rows_left,
    site_id NOT IN (FROM listed) AS withdrawn
FROM first_listed f
"""

PURGE_UNDO_ROUND_TRIP = f"""{_build_scope_cte("purge")}
SELECT table_name, scope_id, count(*) AS rows_before, count(DISTINCT user_id) AS rows_after,
    count(*) + count(DISTINCT user_id) AS rows_archived
FROM (
    SELECT 'site_user' AS table_name, site_id AS scope_id, user_id FROM hit_users
    UNION ALL SELECT 'realm_member', realm_id, user_id FROM hit_members JOIN realm USING (realm_key)
)
GROUP BY table_name, scope_id
"""
