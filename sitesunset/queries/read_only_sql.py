"""DuckDB reference SQL for the queries in `read_only`."""

from sitesunset.queries.common_sql import OWN_REALMS_CTE, TARGETS_CTE
from sitesunset.queries.trial import SNAPSHOT

_GRANT_SELECTIONS_CTE = f"""
WITH {TARGETS_CTE}, {OWN_REALMS_CTE},
listed_realms AS (
    SELECT DISTINCT file_name, realm_key FROM realm JOIN entries ON contains(realm_id, '/' || entry)
    WHERE file_name IN ('lock', 'unlock')
),
restore_sites AS (
    SELECT site_id FROM site
    WHERE site_id IN (SELECT entry FROM entries WHERE file_name = 'restore')
),
restore_realms AS (SELECT * FROM realm JOIN restore_sites ON contains(realm_id, site_id)),
saved AS (SELECT * EXCLUDE archive_name FROM saved_policy_grants WHERE archive_name = '{SNAPSHOT}'),
revocable_by_id AS (
    FROM policy_grants
    WHERE realm_key IN (SELECT realm_key FROM listed_realms WHERE file_name = 'lock')
),
revocable_by_type AS (FROM policy_grants WHERE realm_key IN (FROM target_realms)),
restorable_by_id AS (
    FROM saved WHERE realm_key IN (SELECT realm_key FROM listed_realms WHERE file_name = 'unlock')
),
restorable_batch AS (FROM saved WHERE realm_key IN (SELECT realm_key FROM restore_realms)),
restored_by_id AS (FROM restorable_by_id EXCEPT FROM realm_grant),
restored_batch AS (FROM restorable_batch EXCEPT FROM realm_grant)
"""

LIST_REVOCABLE_GRANTS = f"{_GRANT_SELECTIONS_CTE} SELECT * FROM revocable_by_id"
LIST_RESTORABLE_GRANTS = f"{_GRANT_SELECTIONS_CTE} SELECT * FROM restorable_by_id"
LIST_RESTORABLE_GRANTS_BATCH = f"{_GRANT_SELECTIONS_CTE} SELECT * FROM restorable_batch"
TARGET_SITES = f"WITH {TARGETS_CTE} SELECT site_id FROM targets"
REVOKE_GRANTS_BY_ID = (
    f"{_GRANT_SELECTIONS_CTE} FROM realm_grant EXCEPT ALL FROM revocable_by_id"
)
REVOKE_GRANTS_BY_TYPE = (
    f"{_GRANT_SELECTIONS_CTE} FROM realm_grant EXCEPT ALL FROM revocable_by_type"
)

RESTORE_GRANTS_BY_ID = f"""{_GRANT_SELECTIONS_CTE}
SELECT *, false AS restored FROM realm_grant UNION ALL SELECT *, true FROM restored_by_id
"""

RESTORE_GRANTS_BATCH = f"""{_GRANT_SELECTIONS_CTE}
SELECT *, false AS restored FROM realm_grant UNION ALL SELECT *, true FROM restored_batch
"""

RUN_ALL_BATCH_TASKS = _GRANT_SELECTIONS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{task}' AS task, '2024-02-01-00-00' AS run_stamp, count(*) AS row_count FROM {cte}"
    for task, cte in {
        "READ_ONLY_LIST": "targets",
        "READ_ONLY_UPDATE": "revocable_by_type",
        "READ_ONLY_RESTORE_LIST": "restorable_batch",
        "READ_ONLY_RESTORE": "restored_batch",
        "ACTION_LOG_LIST": "targets",
        "ACTION_LOG_COUNT": "targets",
        "ACTION_LOG_UPDATE": "targets",
    }.items()
)

GRANT_COUNTS = f"""{_GRANT_SELECTIONS_CTE},
effects (job, rows_deleted, rows_inserted, realms_changed) AS (
    SELECT 'revoke_grants_by_id', count(*), 0, count(DISTINCT realm_key) FROM revocable_by_id
    UNION ALL
    SELECT 'revoke_grants_by_type', count(*), 0, count(DISTINCT realm_key) FROM revocable_by_type
    UNION ALL
    SELECT 'restore_grants_by_id', 0, count(*), count(DISTINCT realm_key) FROM restored_by_id
    UNION ALL
    SELECT 'restore_grants_batch', 0, count(*), count(DISTINCT realm_key) FROM restored_batch
)
SELECT job, rows_before, rows_deleted, rows_inserted,
    rows_before - rows_deleted + rows_inserted AS rows_after, realms_changed
FROM (SELECT *, (SELECT count(*) FROM realm_grant) AS rows_before FROM effects)
"""

GRANT_SNAPSHOT_DIFF = f"""
WITH {TARGETS_CTE},
saved AS (
    SELECT realm_key, role_key, function_key FROM archive_row WHERE archive_name = '{SNAPSHOT}'
        AND realm_key IS NOT NULL AND role_key IS NOT NULL AND function_key IS NOT NULL
)
SELECT *, role_key IN (SELECT role_key FROM policy_roles)
    AND function_key IN (SELECT function_key FROM policy_functions) AS in_policy
FROM (
    SELECT *, 'removed' AS difference FROM (FROM saved EXCEPT FROM realm_grant)
    UNION ALL SELECT *, 'added' FROM (FROM realm_grant EXCEPT FROM saved)
)
"""

CHOOSE_RESTORE_SNAPSHOT = f"""{_GRANT_SELECTIONS_CTE},
snapshots AS (SELECT DISTINCT archive_name FROM archive_row WHERE archive_name ^@ 'grants_'),
missing AS (
    SELECT DISTINCT * FROM saved_policy_grants
    ANTI JOIN realm_grant USING (realm_key, role_key, function_key)
),
gains AS (
    SELECT site_id, archive_name, count(realm_key) AS restorable
    FROM (FROM restore_sites, snapshots)
    LEFT JOIN (FROM missing JOIN restore_realms USING (realm_key)) USING (site_id, archive_name)
    GROUP BY ALL
)
SELECT *, restorable > 0 AND restorable = max(restorable) OVER (PARTITION BY site_id) AS is_best
FROM gains
"""

RESUME_LOGGED_REVOKE = f"""{_GRANT_SELECTIONS_CTE}
SELECT site_id, 1::BIGINT AS log_rows, total AS snapshot_grants, total - revoked AS grants_left
FROM (
    SELECT site_id,
        (SELECT count(*) FROM realm_grant JOIN own_realms o USING (realm_key)
            WHERE o.site_id = t.site_id) AS total,
        (SELECT count(*) FROM policy_grants JOIN own_realms o USING (realm_key)
            WHERE o.site_id = t.site_id) AS revoked
    FROM targets t
)
"""

REVOKE_RESTORE_ROUND_TRIP = f"""{_GRANT_SELECTIONS_CTE}
SELECT realm_key, total AS grants_before, total - lost AS grants_after_revoke,
    IF(realm_key IN (SELECT realm_key FROM listed_realms WHERE file_name = 'lock'),
        total, total - lost) AS grants_after_restore
FROM (SELECT realm_key, count(*) AS lost FROM (SELECT DISTINCT * FROM revocable_by_type) GROUP BY 1)
JOIN (SELECT realm_key, count(*) AS total FROM (SELECT DISTINCT * FROM realm_grant) GROUP BY 1)
    USING (realm_key)
"""
