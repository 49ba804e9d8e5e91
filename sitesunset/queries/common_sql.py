"""Common table expressions shared by the DuckDB reference queries.

The queries run against views named after the export's files. They favor readability, using plain
`contains`, `OR` and subqueries, so they are independent of the Spark jobs' query optimizations.
"""

ENTRIES_CTE = r"""
entries AS (
    SELECT * FROM (
        SELECT file_name, received_at, CASE
            WHEN file_name IN ('purge', 'undo', 'verify') THEN nullif(line, '0')
            WHEN file_name IN ('lock', 'unlock') AND len(tokens) = 1 AND tokens[1][1] <> '#'
                THEN tokens[1]
            WHEN file_name IN ('exempt', 'restore') AND line[1] <> '#' THEN split_part(line, ' ', 1)
            WHEN file_name = 'check' AND tokens[1][1] <> '#' THEN line
            WHEN file_name IN ('cohort', 'capped') THEN payload
        END AS entry
        FROM (
            SELECT *, regexp_replace(payload, '\r\z', '') AS line,
                regexp_extract_all(payload, '[^[:space:]]+') AS tokens
            FROM raw_text WHERE file_name <> 'response'
        )
    ) WHERE entry <> ''
)"""

POLICY_CTE = """
policy_types AS (SELECT term_name AS site_type FROM auth_term WHERE kind = 'policy_type'),
policy_roles AS (
    SELECT term_key AS role_key, term_name AS role_name FROM auth_term
    WHERE kind = 'role'
        AND term_name IN (SELECT term_name FROM auth_term WHERE kind = 'policy_role')
),
policy_functions AS (
    SELECT term_key AS function_key, term_name AS function_name FROM auth_term
    WHERE kind = 'function'
        AND term_name IN (SELECT term_name FROM auth_term WHERE kind = 'policy_function')
),
policy_sites AS (SELECT * FROM site WHERE site_type IN (FROM policy_types)),
policy_grants AS (
    SELECT realm_key, role_key, function_key FROM realm_grant
    JOIN policy_roles USING (role_key) JOIN policy_functions USING (function_key)
),
saved_policy_grants AS (
    SELECT archive_name, realm_key, role_key, function_key FROM archive_row
    JOIN policy_roles USING (role_key) JOIN policy_functions USING (function_key)
)"""

TARGETS_CTE = f"""{ENTRIES_CTE}, {POLICY_CTE},
targets AS (
    SELECT site_id, site_type FROM policy_sites
    WHERE site_id NOT IN (SELECT entry FROM entries WHERE file_name = 'exempt')
),
target_realms AS (
    SELECT DISTINCT realm_key FROM realm JOIN targets ON contains(realm_id, site_id)
    WHERE site_id <> ''
)"""

OWN_REALMS_CTE = """
own_realms AS (
    SELECT site_id, realm_key, realm_id FROM site JOIN realm ON realm_id = '/site/' || site_id
    WHERE site_id <> ''
)"""

PROJECTS_CTE = """
projects AS (SELECT * FROM site WHERE site_type IN ('project', 'specialized_projects'))"""

MANAGERS_CTE = f"""{OWN_REALMS_CTE},
managers AS (
    SELECT DISTINCT site_id, user_id
    FROM own_realms JOIN realm_member USING (realm_key) JOIN auth_term ON term_key = role_key
    WHERE active = '1' AND kind = 'role' AND term_name IN ('Owner', 'Instructor', 'maintain')
)"""

PROPERTIES_CTE = """
properties AS (
    SELECT site_id, tool_id, p.prop_name, p.prop_value
    FROM (SELECT site_id, tool_id, unnest(tool_properties) AS p FROM site_tool)
)"""

LOCK_RECORDS_CTE = """
lock_records AS (
    SELECT site_id, record_time, record_id, action_taken = 'READ_ONLY_UPDATE' AS locks
    FROM site_record
    WHERE kind = 'action' AND action_taken IN ('READ_ONLY_UPDATE', 'READ_ONLY_RESTORE')
        AND site_id IS NOT NULL AND record_time IS NOT NULL
)"""

LOGGED_PURGES_CTE = """
logged_purges AS (
    SELECT site_id, record_time AS purged_at FROM site_record
    WHERE kind = 'action' AND action_taken IN ('DELETE_MEMBERS', 'UNDELETE_MEMBERS')
        AND site_id IS NOT NULL AND record_time IS NOT NULL
    QUALIFY action_taken = 'DELETE_MEMBERS'
        AND row_number() OVER (PARTITION BY site_id ORDER BY record_time DESC, record_id DESC) = 1
)"""

RESPONSES_CTE = r"""
parsed AS (
    SELECT text_id, received_at, payload,
        regexp_extract(
            payload, '(?sm)(\d\d\d)[[:space:]]+http.+/site/(.+)/memberships.json$', ['code', 'site']
        ) AS line,
        nullif(regexp_replace(coalesce(
            nullif(regexp_extract(payload, 'eid=id=([;:(),-@\w.'']+)', 1), ''),
            regexp_extract(payload, 'id \(([\]&'';:(),-@\w.]+)\)', 1)
        ), '::site.+$', ''), '') AS eid
    FROM raw_text WHERE file_name = 'response'
),
responses AS (
    SELECT text_id, received_at, payload, eid,
        nullif(line.site, '') AS site_id, nullif(line.code, '') AS status,
        CASE WHEN line.code = '200' THEN 'ok' WHEN line.code = '501' THEN 'unknown_site'
            WHEN eid IS NOT NULL THEN 'repairable' ELSE 'unknown_error' END AS outcome
    FROM parsed
),
repairable AS (FROM responses WHERE outcome = 'repairable'),
unknown_users AS (FROM user_id_map WHERE eid IN (SELECT eid FROM repairable))"""
