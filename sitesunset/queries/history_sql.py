"""DuckDB reference SQL for the queries in `history`."""

from sitesunset.queries.common_sql import LOCK_RECORDS_CTE, TARGETS_CTE
from sitesunset.queries.trial import RUN_TIME

PREVIEW_ACTION_LOG = f"""
WITH {TARGETS_CTE}
SELECT TIMESTAMP '{RUN_TIME}' AS action_time, site_id, 'ACTION_LOG_LIST' AS action_taken
FROM targets
"""

COUNT_ACTION_LOG = f"WITH {TARGETS_CTE} SELECT count(*) AS site_count FROM targets"

LOG_TARGET_SITES = f"""
WITH {TARGETS_CTE}
SELECT record_time AS action_time, site_id, action_taken FROM site_record WHERE kind = 'action'
UNION ALL SELECT TIMESTAMP '{RUN_TIME}', site_id, 'READ_ONLY_UPDATE' FROM targets
"""

EXPORT_ACTION_LOG = """
SELECT record_id, date_trunc('second', record_time) AS action_time, site_id, action_taken,
    strftime(record_time, '%Y%m%d') AS day_stamp, strftime(record_time, '%y%m%d%H') AS hour_stamp,
    strftime(record_time, '%Y-%m-%d-%H-%M') AS minute_stamp
FROM site_record WHERE kind = 'action'
"""

READ_ONLY_PERIODS = f"""
WITH {LOCK_RECORDS_CTE},
steps AS (
    SELECT *, locks AND NOT lag(locks, 1, false)
        OVER (PARTITION BY site_id ORDER BY record_time, record_id) AS opens
    FROM lock_records
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY site_id ORDER BY record_time, record_id)::INT
        AS period_no
    FROM steps
)
SELECT site_id, period_no, min(record_time) AS locked_at,
    min(record_time) FILTER (NOT locks) AS unlocked_at, count(*) FILTER (locks) AS update_rows
FROM numbered WHERE period_no > 0 GROUP BY site_id, period_no
"""

CONTENT_ADDED_WHILE_READ_ONLY = f"""
WITH {LOCK_RECORDS_CTE}
SELECT c.record_id, c.site_id, c.kind, c.record_time, l.record_time AS locked_at
FROM site_record c JOIN lock_records l ON l.site_id = c.site_id AND l.record_time <= c.record_time
WHERE c.kind IN ('resource', 'message')
QUALIFY locks AND 1 = row_number()
    OVER (PARTITION BY c.record_id ORDER BY l.record_time DESC, l.record_id DESC)
"""

_IS_BAD_FLAG = "coalesce({}, '') NOT IN ('0', '1', '')"

CREATE_HISTORY_TABLES = f"""
WITH checked (table_name, rejected) AS (
    SELECT 'archive_site_user', coalesce(site_id, '') = '' OR coalesce(user_id, '') = ''
        OR permission IS NULL OR length(site_id) > 99 OR length(user_id) > 99
    FROM archive_row WHERE archive_name = 'site_user'
    UNION ALL
    SELECT 'archive_realm_member', realm_key IS NULL OR coalesce(user_id, '') = ''
        OR role_key IS NULL OR length(user_id) > 99
        OR {_IS_BAD_FLAG.format("active")} OR {_IS_BAD_FLAG.format("provided")}
    FROM archive_row WHERE archive_name = 'realm_member'
    UNION ALL
    SELECT 'action_log', (length(site_id) > 99 OR length(action_taken) > 99) IS TRUE
    FROM site_record WHERE kind = 'action'
)
SELECT table_name, count(*) FILTER (NOT rejected) AS loaded_rows,
    count(*) FILTER (rejected) AS rejected_rows
FROM unnest(['archive_site_user', 'archive_realm_member', 'archive_roster', 'action_log'])
    AS tables (table_name)
LEFT JOIN checked USING (table_name) GROUP BY table_name
"""

_ID_RULE = "CASE WHEN {0} = '' THEN 'missing' WHEN length({0}) > 99 THEN 'too_long' END"
_NUMBER_RULE = "IF({} IS NULL, 'missing', NULL)"
_FLAG_RULE = f"IF({_IS_BAD_FLAG}, 'bad_flag', NULL)"
_ROW_KEYS = {
    "site_user": "site_id, NULL::BIGINT AS realm_key",
    "realm_member": "NULL, realm_key",
}

CONSTRAINT_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {_ROW_KEYS[table]}, user_id, '{column}' AS column_name, "
    f"{rule.format(column)} AS rule FROM {table} WHERE rule IS NOT NULL"
    for table, column, rule in [
        ("site_user", "site_id", _ID_RULE),
        ("site_user", "user_id", _ID_RULE),
        ("site_user", "permission", _NUMBER_RULE),
        ("realm_member", "user_id", _ID_RULE),
        ("realm_member", "role_key", _NUMBER_RULE),
        ("realm_member", "active", _FLAG_RULE),
        ("realm_member", "provided", _FLAG_RULE),
    ]
)

COMPACT_MEMBER_ARCHIVES = """
SELECT *, count(*) OVER (PARTITION BY archive_name, site_id, realm_key, user_id) > 1 AS conflicting
FROM (
    SELECT archive_name, site_id, NULL::BIGINT AS realm_key, user_id, permission,
        NULL::BIGINT AS role_key, NULL::VARCHAR AS active, NULL::VARCHAR AS provided,
        count(*) AS copies
    FROM archive_row WHERE archive_name = 'site_user' GROUP BY ALL
    UNION ALL
    SELECT archive_name, NULL, realm_key, user_id, NULL, role_key, active, provided, count(*)
    FROM archive_row WHERE archive_name = 'realm_member' GROUP BY ALL
)
"""
