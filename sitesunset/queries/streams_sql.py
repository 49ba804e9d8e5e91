"""DuckDB reference SQL for the final output of `streams` once all input has been processed."""

from sitesunset.queries.common_sql import ENTRIES_CTE, POLICY_CTE, RESPONSES_CTE

_ACTIONS = """
actions AS (
    FROM site_record WHERE kind = 'action' AND record_time IS NOT NULL AND action_taken IS NOT NULL
)"""

STREAM_DAILY_ACTIONS = f"""
WITH {_ACTIONS}
SELECT record_time::DATE AS action_day, action_taken, count(*) AS log_rows,
    count(DISTINCT site_id) AS sites
FROM actions GROUP BY ALL
"""

STREAM_SITE_STATUS = f"""
WITH {_ACTIONS}
SELECT site_id,
    last(action_taken ORDER BY record_time, record_id) FILTER (action_taken LIKE 'READ%')
        IS NOT DISTINCT FROM 'READ_ONLY_UPDATE' AS is_read_only,
    last(action_taken ORDER BY record_time, record_id) FILTER (action_taken LIKE '%MEMBERS')
        IS NOT DISTINCT FROM 'DELETE_MEMBERS' AS is_purged,
    last(action_taken ORDER BY record_time, record_id) AS last_action,
    max(record_time) AS last_action_time
FROM actions
WHERE site_id IS NOT NULL AND action_taken
    IN ('READ_ONLY_UPDATE', 'READ_ONLY_RESTORE', 'DELETE_MEMBERS', 'UNDELETE_MEMBERS')
GROUP BY site_id
"""

STREAM_ADMIN_RUNS = f"""
WITH {_ACTIONS},
steps AS (
    SELECT *, record_time - INTERVAL 30 MINUTE
        > lag(record_time) OVER (PARTITION BY action_taken ORDER BY record_time) AS starts
    FROM actions
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY action_taken ORDER BY record_time) AS run
    FROM steps
)
SELECT action_taken, min(record_time) AS started_at, max(record_time) AS ended_at,
    count(*) AS log_rows, count(DISTINCT site_id) AS sites
FROM numbered GROUP BY action_taken, run
"""

STREAM_DELETION_QUEUE = """
SELECT r.site_id, eid, min(record_time) AS first_request, s.site_id IS NOT NULL AS site_known,
    title, site_type
FROM site_record r LEFT JOIN site s ON s.site_id = r.site_id
WHERE kind = 'delete_choice' AND r.site_id IS NOT NULL AND eid IS NOT NULL
GROUP BY ALL
"""

STREAM_REQUEST_TO_PURGE = f"""
WITH {_ACTIONS}
SELECT *, date_sub('second', requested_at, purged_at) AS wait_seconds
FROM (
    SELECT record_id, site_id, record_time AS requested_at,
        (SELECT min(p.record_time) FROM actions p
            WHERE p.action_taken = 'DELETE_MEMBERS' AND p.site_id = r.site_id
                AND p.record_time BETWEEN r.record_time AND r.record_time + INTERVAL 720 HOUR
        ) AS purged_at
    FROM site_record r
    WHERE kind = 'delete_choice' AND site_id IS NOT NULL AND record_time IS NOT NULL
)
"""

STREAM_REPAIR_QUEUE = f"""
WITH {RESPONSES_CTE}
SELECT eid, count(*) AS responses, count(DISTINCT site_id) AS sites, min(received_at) AS first_seen,
    (SELECT count(*) FROM user_id_map u JOIN realm_member USING (user_id) WHERE u.eid = r.eid)
        AS memberships
FROM repairable r GROUP BY eid
"""

STREAM_REVOKE_GRANTS = f"""
WITH {ENTRIES_CTE}, {POLICY_CTE}
SELECT realm_key, grants_removed, total - grants_removed AS grants_left, first_requested_at
FROM (
    SELECT realm_key, min(received_at) AS first_requested_at
    FROM realm JOIN entries ON contains(realm_id, '/' || entry) WHERE file_name = 'lock' GROUP BY 1
)
JOIN (SELECT realm_key, count(*) AS grants_removed FROM policy_grants GROUP BY 1) USING (realm_key)
JOIN (SELECT realm_key, count(*) AS total FROM realm_grant GROUP BY 1) USING (realm_key)
"""

STREAM_LOCK_STATES = f"""
WITH {ENTRIES_CTE}, {POLICY_CTE},
latest AS (
    SELECT realm_key, file_name = 'lock' AS is_locked, received_at AS requested_at
    FROM realm JOIN entries ON contains(realm_id, '/' || entry)
    WHERE file_name IN ('lock', 'unlock')
    QUALIFY row_number() OVER (
        PARTITION BY realm_key ORDER BY requested_at DESC NULLS LAST, is_locked DESC
    ) = 1
)
SELECT realm_key, is_locked, requested_at,
    CASE WHEN is_locked THEN coalesce(covered, 0) ELSE 0 END AS grants_withheld,
    coalesce(total, 0) - grants_withheld AS grants_live
FROM latest
LEFT JOIN (SELECT realm_key, count(*) AS covered FROM policy_grants GROUP BY 1) USING (realm_key)
LEFT JOIN (SELECT realm_key, count(*) AS total FROM realm_grant GROUP BY 1) USING (realm_key)
"""
