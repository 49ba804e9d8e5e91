"""DuckDB reference SQL for the queries in `health`."""

from sitesunset.queries.common_sql import (
    ENTRIES_CTE,
    LOGGED_PURGES_CTE,
    MANAGERS_CTE,
    OWN_REALMS_CTE,
    POLICY_CTE,
    RESPONSES_CTE,
)

CLASSIFY_RESPONSES = f"""
WITH {RESPONSES_CTE}
SELECT text_id, site_id, status, outcome, eid,
    IF(outcome = 'unknown_error', payload, NULL) AS detail
FROM responses
"""

REPAIR_LISTS = f"""
WITH {RESPONSES_CTE}
SELECT 'sites' AS list_name, site_id AS entry FROM repairable WHERE site_id IS NOT NULL
UNION SELECT 'users', eid FROM repairable
"""

REMOVE_UNKNOWN_MEMBERS = f"""
WITH {RESPONSES_CTE}
SELECT realm_member.*, eid FROM realm_member JOIN unknown_users USING (user_id)
"""

REPAIR_UNDO_ROUND_TRIP = f"""
WITH {RESPONSES_CTE}, {LOGGED_PURGES_CTE},
emptied AS (
    SELECT realm_key FROM realm JOIN logged_purges ON starts_with(realm_id, '/site/' || site_id)
    WHERE site_id <> ''
)
SELECT user_id, count(*) AS rows_before, 0::BIGINT AS rows_after_repair,
    count(realm_key) FILTER (realm_key NOT IN (FROM emptied)) AS rows_after_undo
FROM realm_member JOIN unknown_users USING (user_id) GROUP BY user_id
"""

SITES_WITH_UNKNOWN_MEMBERS = f"""
WITH {RESPONSES_CTE}, {OWN_REALMS_CTE}
SELECT site_id, count(DISTINCT user_id) AS unknown_members,
    count(DISTINCT user_id) FILTER (text_id IS NOT NULL) AS reported_members
FROM own_realms JOIN realm_member USING (realm_key) JOIN unknown_users USING (user_id)
LEFT JOIN repairable USING (site_id, eid)
GROUP BY site_id
"""

MEMBERSHIP_CHECK_COVERAGE = f"""
WITH {ENTRIES_CTE}, {RESPONSES_CTE}
SELECT entry AS site_id, count(text_id) AS responses, count(*) FILTER (outcome <> 'ok') AS failures,
    coalesce(last(outcome ORDER BY received_at, text_id), 'unchecked') AS last_outcome,
    max(received_at) AS last_checked_at
FROM (SELECT DISTINCT entry FROM entries WHERE file_name = 'check')
LEFT JOIN responses ON entry = site_id
GROUP BY entry
"""

SITES_LEFT_WITHOUT_MANAGER = f"""
WITH {POLICY_CTE}, {MANAGERS_CTE}, {RESPONSES_CTE}
SELECT site_id,
    (SELECT count(*) FROM managers m WHERE m.site_id = s.site_id) AS managers_removed,
    (SELECT count(DISTINCT user_id) FROM own_realms o JOIN realm_member USING (realm_key)
        WHERE o.site_id = s.site_id AND active = '1'
            AND user_id NOT IN (SELECT user_id FROM unknown_users)) AS members_left
FROM policy_sites s
WHERE site_id NOT IN (SELECT site_id FROM managers ANTI JOIN unknown_users USING (user_id))
"""

RECONCILE_SERVED_MEMBERS = rf"""
WITH {RESPONSES_CTE},
bodies AS (
    SELECT *, try_cast(regexp_replace(payload, '[^\n]+\n*\z', '') AS JSON) AS body
    FROM responses WHERE outcome = 'ok'
),
served AS (
    SELECT site_id, member ->> 'login' AS login, member ->> 'role' AS role_name,
        count(DISTINCT text_id) AS responses, max(received_at) AS last_seen
    FROM (SELECT *, unnest(json_extract(body, '$.members[*]')) AS member FROM bodies)
    WHERE json_type(member, '$.login') = 'VARCHAR' AND json_type(member, '$.role') = 'VARCHAR'
    GROUP BY ALL
),
held AS (
    SELECT realm_id, eid, active, term_name
    FROM realm JOIN realm_member USING (realm_key) JOIN user_id_map USING (user_id)
    LEFT JOIN auth_term ON kind = 'role' AND term_key = role_key
)
SELECT site_id, login, role_name, responses, last_seen,
    CASE WHEN login NOT IN (SELECT eid FROM user_id_map) THEN 'unknown_login'
        WHEN count(eid) = 0 THEN 'no_membership'
        WHEN count(*) FILTER (active = '1') = 0 THEN 'inactive'
        WHEN count(*) FILTER (active = '1' AND term_name = role_name) = 0 THEN 'other_role'
        ELSE 'confirmed' END AS verdict
FROM served LEFT JOIN held ON realm_id = '/site/' || site_id AND eid = login
GROUP BY site_id, login, role_name, responses, last_seen
"""
