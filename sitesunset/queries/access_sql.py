"""DuckDB reference SQL for the queries in `access`."""

from sitesunset.queries.common_sql import (
    LOCK_RECORDS_CTE,
    OWN_REALMS_CTE,
    POLICY_CTE,
    TARGETS_CTE,
)

POLICY_KEYS = """
SELECT wanted.kind, wanted.term_name, known.term_key AS resolved_key,
    (SELECT count(*) FROM realm_grant
        WHERE IF(known.kind = 'role', role_key, function_key) = known.term_key) AS grant_rows
FROM auth_term wanted
LEFT JOIN auth_term known
    ON 'policy_' || known.kind = wanted.kind AND known.term_name = wanted.term_name
WHERE wanted.kind IN ('policy_role', 'policy_function')
"""

POLICY_GRANT_MATRIX = f"""
WITH {TARGETS_CTE}, {OWN_REALMS_CTE}
SELECT role_name, function_name, count(DISTINCT site_id) AS sites_holding,
    (SELECT count(*) FROM targets) - count(DISTINCT site_id) AS sites_lacking
FROM (FROM policy_roles, policy_functions)
LEFT JOIN (FROM targets JOIN own_realms USING (site_id) JOIN realm_grant USING (realm_key))
    USING (role_key, function_key)
GROUP BY role_name, function_name
"""

EXEMPT_SITE_COLLATERAL = f"""
WITH {TARGETS_CTE}, {OWN_REALMS_CTE}
SELECT o.site_id, t.site_id AS target_site_id,
    (SELECT count(DISTINCT (role_key, function_key)) FROM policy_grants g
        WHERE g.realm_key = o.realm_key) AS grants_lost
FROM own_realms o JOIN targets t ON contains(o.realm_id, t.site_id)
WHERE t.site_id <> '' AND o.site_id IN (SELECT entry FROM entries WHERE file_name = 'exempt')
"""

LOCK_COLLATERAL = f"""
WITH {TARGETS_CTE}
SELECT entry AS listed_id, realm_id, count(*) AS grant_rows_lost
FROM (SELECT DISTINCT entry FROM entries WHERE file_name = 'lock')
JOIN realm ON contains(realm_id, '/' || entry) JOIN policy_grants USING (realm_key)
GROUP BY entry, realm_id
QUALIFY NOT bool_or(ends_with(realm_id, '/' || entry) OR contains(realm_id, '/' || entry || '/'))
    OVER (PARTITION BY realm_id)
"""

USERS_LOSING_WRITE_ACCESS = f"""
WITH {TARGETS_CTE}
SELECT user_id, eid, count(DISTINCT realm_key) AS realms_affected,
    count(DISTINCT function_key) AS functions_lost,
    count(DISTINCT (realm_key, function_key)) AS rights_lost
FROM realm_member JOIN policy_grants USING (realm_key, role_key)
JOIN target_realms USING (realm_key) LEFT JOIN user_id_map USING (user_id)
WHERE active = '1'
GROUP BY user_id, eid
"""

EFFECTIVE_PERMISSIONS = f"""
WITH {POLICY_CTE}, {OWN_REALMS_CTE}
SELECT site_id, user_id, count(DISTINCT function_key) AS function_count,
    count(DISTINCT function_key) FILTER (function_name IS NOT NULL) AS write_function_count
FROM own_realms JOIN realm_member USING (realm_key)
LEFT JOIN realm_grant USING (realm_key, role_key) LEFT JOIN policy_functions USING (function_key)
WHERE active = '1'
GROUP BY site_id, user_id
"""

READ_ONLY_COMPLIANCE = f"""
WITH {POLICY_CTE}, {OWN_REALMS_CTE}, {LOCK_RECORDS_CTE}
SELECT *, IF(logged_read_only, IF(write_grants = 0, 'locked', 'leaking'),
    IF(write_grants = 0, 'unlogged', 'open')) AS verdict
FROM (
    SELECT site_id,
        (SELECT locks FROM lock_records l WHERE l.site_id = s.site_id
            ORDER BY record_time DESC, record_id DESC LIMIT 1) IS TRUE AS logged_read_only,
        (SELECT count(DISTINCT (role_key, function_key))
            FROM policy_grants JOIN own_realms o USING (realm_key)
            WHERE o.site_id = s.site_id) AS write_grants
    FROM policy_sites s
)
"""

POLICY_GAPS = f"""
WITH {TARGETS_CTE},
gaps AS (
    SELECT realm_key, realm_id, role_key, any_value(term_name) AS role_name,
        list(function_name ORDER BY function_name) AS write_functions
    FROM (FROM realm_grant EXCEPT FROM policy_grants)
    JOIN target_realms USING (realm_key) JOIN realm USING (realm_key)
    JOIN policy_functions USING (function_key)
    LEFT JOIN auth_term ON kind = 'role' AND term_key = role_key
    GROUP BY realm_key, realm_id, role_key
)
SELECT *, (SELECT count(DISTINCT user_id) FROM realm_member m
    WHERE m.realm_key = g.realm_key AND m.role_key = g.role_key AND active = '1') AS active_members
FROM gaps g
"""
