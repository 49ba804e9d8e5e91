"""DuckDB reference SQL for the queries in `migrations`."""

from sitesunset.queries.common_sql import (
    LOCK_RECORDS_CTE,
    LOGGED_PURGES_CTE,
    MANAGERS_CTE,
    PROJECTS_CTE,
)

_NEWEST_FIRST = "ORDER BY record_time DESC NULLS LAST, record_id DESC"

_PENDING_CTE = f"""{PROJECTS_CTE},
pending AS (
    SELECT site_id, (SELECT sum(size_bytes) FROM site_record r
        WHERE r.site_id = p.site_id AND kind = 'resource') AS bytes
    FROM projects p
    WHERE NOT EXISTS (FROM site_record r WHERE r.site_id = p.site_id
        AND (kind = 'delete_choice' OR kind = 'migration' AND status = 'ok'))
)"""


def _build_groups_cte(sites_table: str) -> str:
    return f"""{MANAGERS_CTE},
managed AS (FROM managers SEMI JOIN {sites_table} USING (site_id)),
reach (site_id, origin) AS (
    SELECT site_id, site_id FROM {sites_table}
    UNION
    SELECT next.site_id, origin
    FROM reach JOIN managed here USING (site_id) JOIN managed next ON next.user_id = here.user_id
    WHERE origin < next.site_id
),
grouped AS (SELECT site_id, min(origin) AS group_id FROM reach GROUP BY site_id)"""


MIGRATION_STATUS = """
SELECT site_id, bulk_migration_name, status FROM site_record
WHERE kind = 'migration' AND contains(bulk_migration_name, 'Wave 1')
"""

MIGRATION_PROGRESS = f"""
SELECT bulk_migration_name, count(*) AS attempts, count(*) FILTER (age = 1) AS sites,
    count(*) FILTER (age = 1 AND status = 'ok') AS ok_sites,
    count(*) FILTER (age = 1 AND status = 'failed') AS failed_sites,
    sites - ok_sites - failed_sites AS other_sites, ok_sites / sites AS ok_share,
    max(record_time) AS last_attempt
FROM (
    SELECT *, row_number() OVER (PARTITION BY bulk_migration_name, site_id {_NEWEST_FIRST}) AS age
    FROM site_record
    WHERE kind = 'migration' AND bulk_migration_name IS NOT NULL AND site_id IS NOT NULL
)
GROUP BY bulk_migration_name
"""

MERGE_MIGRATION_STATUS = f"""
SELECT site_id, count(*) OVER (PARTITION BY site_id) AS attempts, record_id, record_time,
    bulk_migration_name, status
FROM site_record WHERE kind = 'migration' AND site_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id {_NEWEST_FIRST}) = 1
"""

DELETION_REQUESTS = """
SELECT site_id, eid AS user_id, record_time AS consent_time FROM site_record
WHERE kind = 'delete_choice'
"""

DELETION_CONSENT = f"""
WITH {MANAGERS_CTE},
requests AS (FROM site_record SEMI JOIN site USING (site_id) WHERE kind = 'delete_choice')
SELECT *, IF(consenting = 0, 'none', IF(consenting = managers, 'all', 'some')) AS verdict
FROM (
    SELECT site_id, count(DISTINCT eid) AS requesters, min(record_time) AS first_request,
        (SELECT count(*) FROM managers m WHERE m.site_id = r.site_id) AS managers,
        (SELECT count(DISTINCT user_id)
            FROM managers m JOIN user_id_map USING (user_id) JOIN requests USING (site_id, eid)
            WHERE m.site_id = r.site_id) AS consenting
    FROM requests r GROUP BY site_id
)
"""

UNRECORDED_SITES = f"""
WITH {PROJECTS_CTE}
SELECT site_id, k.kind,
    NOT EXISTS (FROM site_record r WHERE r.kind = k.kind AND r.site_id IS NULL) AS is_certain
FROM projects p, unnest(['migration', 'delete_choice', 'action']) AS k (kind)
WHERE NOT EXISTS (FROM site_record r WHERE r.kind = k.kind AND r.site_id = p.site_id)
"""

MANAGER_NOTICES = f"""
WITH {_PENDING_CTE}, {MANAGERS_CTE}
SELECT user_id, eid, count(*) AS site_count, list(site_id ORDER BY site_id) AS site_ids,
    coalesce(sum(bytes), 0)::BIGINT AS total_bytes
FROM pending JOIN managers USING (site_id) JOIN user_id_map USING (user_id)
GROUP BY user_id, eid
"""

MIGRATION_GROUPS = f"""
WITH RECURSIVE {PROJECTS_CTE}, {_build_groups_cte("projects")}
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
"""

PLAN_MIGRATION_WAVES = f"""
WITH RECURSIVE {_PENDING_CTE}, {_build_groups_cte("pending")},
sized AS (
    SELECT site_id, group_id, coalesce(bytes, 0)::BIGINT AS resource_bytes
    FROM grouped JOIN pending USING (site_id)
),
queue AS (
    SELECT *, sum(effort) OVER (ORDER BY effort, group_id) AS done,
        13 - row_number() OVER (ORDER BY effort DESC, group_id DESC) AS own_wave,
        effort * own_wave > done AS oversized
    FROM (SELECT group_id, sum(resource_bytes + 10000000) AS effort FROM sized GROUP BY group_id)
),
shared AS (
    SELECT 12 - count(*) FILTER (oversized) AS waves, sum(effort) FILTER (NOT oversized) AS total
    FROM queue
)
SELECT sized.*,
    if(oversized, own_wave, (2 * done - effort) * waves // (2 * total) + 1)::INT AS wave, oversized
FROM sized JOIN queue USING (group_id), shared
"""

RETIREMENT_STAGES = f"""
WITH {PROJECTS_CTE}, {LOCK_RECORDS_CTE}, {LOGGED_PURGES_CTE},
migrated AS (FROM site_record WHERE kind = 'migration' AND status = 'ok'),
flagged AS (FROM site_record WHERE kind = 'delete_choice'),
steps AS (
    SELECT site_id, purged_at,
        EXISTS (FROM migrated WHERE site_id = p.site_id) AS is_migrated,
        EXISTS (FROM flagged WHERE site_id = p.site_id) AS is_flagged,
        (SELECT min(record_time) FROM migrated WHERE site_id = p.site_id) AS migrated_at,
        (SELECT min(record_time) FROM flagged WHERE site_id = p.site_id) AS flagged_at,
        (SELECT locks FROM lock_records WHERE site_id = p.site_id {_NEWEST_FIRST} LIMIT 1) AS locked
    FROM projects p LEFT JOIN logged_purges USING (site_id)
)
SELECT site_id,
    CASE WHEN purged_at IS NOT NULL THEN 'purged' WHEN locked THEN 'read_only'
        WHEN is_migrated AND is_flagged THEN 'ready' WHEN is_migrated THEN 'migrated'
        WHEN is_flagged THEN 'flagged' ELSE 'pending' END AS stage,
    migrated_at, flagged_at, purged_at,
    purged_at IS NOT NULL AND (migrated_at <= purged_at OR flagged_at <= purged_at) IS NOT TRUE
        AS purged_too_early
FROM steps
"""

CONTENT_ADDED_SINCE_MIGRATION = """
WITH moves AS (
    SELECT site_id, max(record_time) AS migrated_at FROM site_record SEMI JOIN site USING (site_id)
    WHERE kind = 'migration' AND status = 'ok' GROUP BY site_id
)
SELECT site_id, migrated_at, count(*) FILTER (kind = 'resource') AS new_files,
    coalesce(sum(size_bytes) FILTER (kind = 'resource'), 0)::BIGINT AS new_bytes,
    count(*) FILTER (kind = 'message') AS new_mails, max(record_time) AS last_added_at
FROM moves JOIN site_record USING (site_id)
WHERE kind IN ('resource', 'message') AND record_time > migrated_at
GROUP BY site_id, migrated_at
"""
