"""Independent SQL statements of what some queries return, for checking them on DuckDB.

Each statement runs over the input tables registered as views under their
own names (``hr_deliveries``, ``identity_accounts``, ``employee_history``,
``load_control``) and states the query's result without Spark.
"""

from hrledger.schema import CARRIED, CARRIED_TYPES

# Current versions: flag set and not 'N'.
ACTIVE_VERSIONS_SQL = """
SELECT * FROM employee_history WHERE active_ind IS NOT NULL AND active_ind <> 'N'
"""

# Greatest mark, last commit and number of commits per feed, table and stage.
FEED_WATERMARKS_SQL = """
SELECT business_name, table_name, stage, max(raw_load_tm) AS raw_load_tm,
       max(load_txn_tm) AS load_txn_tm, count(*) AS n_commits
FROM load_control GROUP BY business_name, table_name, stage
"""

# The control row each identity snapshot file would commit.
CONTROL_RECORDS_PER_SNAPSHOT_SQL = """
SELECT file_name, 'IDENTITY' AS business_name, 'identity_stage' AS table_name, 'raw' AS stage,
       max("Load_Datetime") AS raw_load_tm, count(*) AS n_rows
FROM identity_accounts GROUP BY file_name
"""

# Files landed on a later day than the one their name carries.
HR_LATE_DELIVERIES_SQL = """
WITH d AS (
  SELECT file_name, delivered_at,
         try_strptime(regexp_extract(file_name, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), '%Y%m%d')::DATE AS file_day
  FROM hr_deliveries
)
SELECT file_name, file_day, delivered_at, (delivered_at::DATE - file_day)::INTEGER AS days_late
FROM d WHERE delivered_at::DATE > file_day
"""

# Byte-identical documents delivered more than once.
HR_RESENT_FILES_SQL = """
SELECT arg_min(file_name, (delivered_at, file_name)) AS first_file, min(delivered_at) AS first_delivered_at,
       max(delivered_at) AS last_delivered_at, count(*) AS n_copies, count(DISTINCT file_name) AS n_names
FROM hr_deliveries GROUP BY document HAVING count(*) >= 2
"""

# Service-account rows per snapshot day and department.
IDENTITY_SERVICE_ACCOUNTS_BY_DEPARTMENT_SQL = """
SELECT strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day,
       "DEPARTMENT" AS department, count(*) AS n_rows, count(DISTINCT "ID") AS n_accounts
FROM identity_accounts WHERE "USER_ID" = 'N/A' GROUP BY ALL
"""

# USER_ID without whitespace and read as an employee id.
IDENTITY_USER_ID_COMPACT_SQL = """
WITH c AS (
  SELECT "ID", file_name, "USER_ID" AS user_id,
         regexp_replace("USER_ID", '[ \\t\\n\\r\\f\\v]', '', 'g') AS user_id_compact
  FROM identity_accounts
)
SELECT *, CASE WHEN regexp_full_match(user_id_compact, '[+-]?[0-9]+') THEN try_cast(user_id_compact AS INTEGER) END
       AS employee_id
FROM c
"""

# Accounts listed more than once in one snapshot day.
IDENTITY_DUPLICATE_ACCOUNTS_SQL = """
WITH d AS (
  SELECT strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day, * EXCLUDE (file_name)
  FROM identity_accounts
), r AS (
  SELECT snapshot_day, "ID", count(*) AS n FROM d GROUP BY ALL
), x AS (
  SELECT DISTINCT * FROM d
)
SELECT r.snapshot_day, r."ID", r.n AS n_rows, (SELECT count(*) FROM x WHERE x.snapshot_day = r.snapshot_day AND x."ID" = r."ID") AS n_distinct
FROM r WHERE r.n >= 2
"""

# Employee ids claimed by two or more accounts in one snapshot day.
IDENTITY_USER_ID_CONFLICTS_SQL = """
WITH k AS (
  SELECT strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day,
         CASE WHEN regexp_full_match(trim("USER_ID"), '[+-]?[0-9]+') THEN try_cast(trim("USER_ID") AS INTEGER) END
           AS employee_id, "ID", "USER_ID"
  FROM identity_accounts
)
SELECT snapshot_day, employee_id, count(DISTINCT "ID") AS n_accounts, list_sort(list(DISTINCT "USER_ID")) AS user_ids
FROM k WHERE employee_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT "ID") >= 2
"""

# One row per account from the latest snapshot listing it, with its span of snapshots.
IDENTITY_LATEST_PER_ACCOUNT_SQL = """
WITH d AS (
  SELECT strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day, *
  FROM identity_accounts
), s AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_day, "ID" ORDER BY "Load_Datetime" DESC NULLS LAST,
                               "UPN" NULLS FIRST, "EMAIL_ADDRESS" NULLS FIRST, "ADDRESS" NULLS FIRST) AS rn
  FROM d
), l AS (
  SELECT *, row_number() OVER (PARTITION BY "ID" ORDER BY snapshot_day DESC) AS rl,
         min(snapshot_day) OVER (PARTITION BY "ID") AS first_snapshot_day,
         max(snapshot_day) OVER (PARTITION BY "ID") AS last_snapshot_day,
         count(*) OVER (PARTITION BY "ID") AS n_snapshots
  FROM s WHERE rn = 1
)
SELECT "ID", "USER_ID", "EMAIL_ADDRESS", "UPN", "TITLE", "DEPARTMENT", "JOB_STATUS", "IS_TERMINATED", "Load_Datetime",
       first_snapshot_day, last_snapshot_day, n_snapshots::INTEGER AS n_snapshots
FROM l WHERE rl = 1
"""

# Account states (one per ID) of the latest snapshot day, keyed by the employee id USER_ID names.
_LATEST_ACCOUNTS = """
d AS (
  SELECT strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day, *
  FROM identity_accounts
), s AS (
  SELECT *, row_number() OVER (PARTITION BY "ID" ORDER BY "Load_Datetime" DESC NULLS LAST, "UPN" NULLS FIRST,
                               "EMAIL_ADDRESS" NULLS FIRST, "ADDRESS" NULLS FIRST) AS rn
  FROM d WHERE snapshot_day = (SELECT max(snapshot_day) FROM d)
), acc AS (
  SELECT *, CASE WHEN regexp_full_match(trim("USER_ID"), '[+-]?[0-9]+') THEN try_cast(trim("USER_ID") AS INTEGER) END
         AS emp
  FROM s WHERE rn = 1
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_startdate DESC, datepart DESC,
                                 load_datetime DESC NULLS FIRST, position_title ASC NULLS FIRST) AS crn
    FROM employee_history WHERE active_ind IS NOT NULL AND active_ind <> 'N'
  ) WHERE crn = 1
)"""

# Current HR work e-mail against the e-mail of each matched account in the latest snapshot.
EMAIL_MISMATCH_REPORT_SQL = f"""
WITH {_LATEST_ACCOUNTS}
SELECT cur.employee_id, acc."ID", cur.primary_work_email AS hr_email, acc."EMAIL_ADDRESS" AS identity_email,
       CASE WHEN cur.primary_work_email IS NULL OR acc."EMAIL_ADDRESS" IS NULL THEN 'missing'
            WHEN lower(trim(cur.primary_work_email)) = lower(trim(acc."EMAIL_ADDRESS")) THEN 'case_or_space'
            ELSE 'different' END AS kind
FROM cur JOIN acc ON acc.emp = cur.employee_id
WHERE NOT coalesce(cur.primary_work_email = acc."EMAIL_ADDRESS", false)
"""

# One directory row per current employee with their accounts in the latest snapshot.
EMPLOYEE_DIRECTORY_SQL = f"""
WITH {_LATEST_ACCOUNTS}, per AS (
  SELECT emp, count(DISTINCT "ID") AS n_accounts, arg_min("UPN", "ID") AS upn, arg_min("DEPARTMENT", "ID") AS department
  FROM acc WHERE emp IS NOT NULL GROUP BY emp
)
SELECT cur.employee_id, cur.first_name, cur.last_name, cur.primary_work_email, cur.position_title, cur.location,
       cur.manager_employee_id, per.upn, per.department, coalesce(per.n_accounts, 0) AS n_accounts
FROM cur LEFT JOIN per ON per.emp = cur.employee_id
"""

# The four identity text dates as timestamps, in either layout.
_DATE_RULE = """CASE
  WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    THEN try_strptime(trim({c}), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trim({c}), '[0-9]{{2}}-[A-Za-z]{{3}}-[0-9]{{4}}')
    THEN try_strptime(substr(trim({c}), 1, 3) || upper(substr(trim({c}), 4, 1)) || lower(substr(trim({c}), 5, 2))
                      || substr(trim({c}), 7), '%d-%b-%Y')
  END"""
IDENTITY_DATES_TYPED_SQL = f"""
SELECT "ID", file_name, {_DATE_RULE.format(c='"HIRE_DATE"')} AS hire_ts,
       {_DATE_RULE.format(c='"TERMINATION_DATE"')} AS termination_ts,
       {_DATE_RULE.format(c='"CREATION_DATE"')} AS creation_ts,
       {_DATE_RULE.format(c='"DELETION_DATE"')} AS deletion_ts
FROM identity_accounts
"""

# Accounts added, removed or changed between consecutive snapshot days.
IDENTITY_SNAPSHOT_DIFF_SQL = """
WITH d AS (
  SELECT strptime(regexp_extract(file_name, '([0-9]{8})', 1), '%Y%m%d')::DATE AS snapshot_day, *
  FROM identity_accounts
), s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_day, "ID" ORDER BY "Load_Datetime" DESC NULLS LAST,
                                 "UPN" NULLS FIRST, "EMAIL_ADDRESS" NULLS FIRST, "ADDRESS" NULLS FIRST) AS rn
    FROM d) WHERE rn = 1
), days AS (
  SELECT snapshot_day, lag(snapshot_day) OVER (ORDER BY snapshot_day) AS prev_day
  FROM (SELECT DISTINCT snapshot_day FROM d)
), cur AS (
  SELECT s.* FROM s JOIN days USING (snapshot_day) WHERE days.prev_day IS NOT NULL
), prv AS (
  SELECT days.snapshot_day AS next_day, s.* FROM s JOIN days ON days.prev_day = s.snapshot_day
), j AS (
  SELECT coalesce(cur.snapshot_day, prv.next_day) AS snapshot_day, coalesce(cur."ID", prv."ID") AS "ID",
         CASE WHEN prv."ID" IS NULL THEN 'added' WHEN cur."ID" IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
         CASE WHEN cur."ID" IS NOT NULL AND prv."ID" IS NOT NULL THEN list_filter([
           CASE WHEN cur."USER_ID" IS DISTINCT FROM prv."USER_ID" THEN 'USER_ID' END,
           CASE WHEN cur."EMAIL_ADDRESS" IS DISTINCT FROM prv."EMAIL_ADDRESS" THEN 'EMAIL_ADDRESS' END,
           CASE WHEN cur."TITLE" IS DISTINCT FROM prv."TITLE" THEN 'TITLE' END,
           CASE WHEN cur."DEPARTMENT" IS DISTINCT FROM prv."DEPARTMENT" THEN 'DEPARTMENT' END,
           CASE WHEN cur."LOCATION" IS DISTINCT FROM prv."LOCATION" THEN 'LOCATION' END,
           CASE WHEN cur."JOB_STATUS" IS DISTINCT FROM prv."JOB_STATUS" THEN 'JOB_STATUS' END,
           CASE WHEN cur."IS_TERMINATED" IS DISTINCT FROM prv."IS_TERMINATED" THEN 'IS_TERMINATED' END,
           CASE WHEN cur."SUPERVISOR_ID" IS DISTINCT FROM prv."SUPERVISOR_ID" THEN 'SUPERVISOR_ID' END
         ], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS changed_fields
  FROM cur FULL OUTER JOIN prv ON cur.snapshot_day = prv.next_day AND cur."ID" = prv."ID"
)
SELECT * FROM j WHERE change_type <> 'changed' OR len(changed_fields) > 0
"""

# Newest active version per employee and its number of active versions.
CURRENT_EMPLOYEE_SNAPSHOT_SQL = """
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_startdate DESC, datepart DESC,
                                load_datetime DESC NULLS FIRST, position_title ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY employee_id) AS n_active
  FROM employee_history WHERE active_ind IS NOT NULL AND active_ind <> 'N'
)
SELECT employee_id, first_name, last_name, primary_work_email, position_title, location, manager_employee_id,
       supervisory_org_name, cost_center_id, active_status, effective_startdate, n_active
FROM a WHERE rn = 1
"""

# The version in force on 2023-07-01 per employee.
HISTORY_AS_OF_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_startdate DESC, datepart DESC,
                                load_datetime DESC NULLS FIRST, position_title ASC NULLS FIRST) AS rn
  FROM employee_history
  WHERE effective_startdate <= TIMESTAMP '2023-07-01 00:00:00' AND effective_enddate > TIMESTAMP '2023-07-01 00:00:00'
)
SELECT employee_id, effective_startdate, effective_enddate, position_title, location, manager_employee_id,
       supervisory_organization_id, cost_center_id, active_status
FROM c WHERE rn = 1
"""

# Versions opened in the first half of 2023, new or update.
HISTORY_CHANGES_BETWEEN_SQL = """
SELECT h.employee_id, h.effective_startdate, h.effective_enddate, h.active_ind, h.datepart,
       CASE WHEN EXISTS (SELECT 1 FROM employee_history e WHERE e.employee_id = h.employee_id
                         AND e.effective_startdate < h.effective_startdate) THEN 'update' ELSE 'new' END AS change_kind
FROM employee_history h
WHERE h.effective_startdate >= TIMESTAMP '2023-01-01 00:00:00' AND h.effective_startdate < TIMESTAMP '2023-07-01 00:00:00'
"""

# Employees breaking the history's invariants, overlaps counted by explicit pairs.
HISTORY_INTEGRITY_REPORT_SQL = """
WITH h AS (SELECT row_number() OVER () AS rid, * FROM employee_history),
k AS (
  SELECT employee_id, count(*) AS n_versions,
         count(*) FILTER (WHERE active_ind IS NOT NULL AND active_ind <> 'N') AS n_active,
         count(*) FILTER (WHERE effective_enddate < effective_startdate) AS n_end_before_start
  FROM h GROUP BY employee_id
),
p AS (
  SELECT i.employee_id, count(*) AS n_overlaps FROM h i JOIN h j
    ON i.employee_id = j.employee_id AND i.rid < j.rid
   AND ((i.effective_startdate <= j.effective_startdate AND j.effective_startdate < i.effective_enddate)
     OR (j.effective_startdate <= i.effective_startdate AND i.effective_startdate < j.effective_enddate))
  GROUP BY i.employee_id
)
SELECT k.*, coalesce(p.n_overlaps, 0) AS n_overlaps FROM k LEFT JOIN p USING (employee_id)
WHERE k.n_active <> 1 OR k.n_end_before_start > 0 OR coalesce(p.n_overlaps, 0) > 0
"""

# Headcount per organisation at each month start of Feb 2022 .. Jan 2024, reported by month end.
HEADCOUNT_BY_ORG_MONTH_SQL = """
WITH t AS (SELECT unnest(generate_series(TIMESTAMP '2022-02-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH)) AS instant),
c AS (
  SELECT t.instant, h.*, row_number() OVER (PARTITION BY t.instant, h.employee_id
            ORDER BY h.effective_startdate DESC, h.datepart DESC, h.load_datetime DESC NULLS FIRST,
                     h.position_title ASC NULLS FIRST) AS rn
  FROM t JOIN employee_history h ON h.effective_startdate <= t.instant AND t.instant < h.effective_enddate
)
SELECT (instant::DATE - 1) AS month_end, supervisory_organization_id, count(DISTINCT employee_id) AS headcount,
       count(DISTINCT employee_id) FILTER (WHERE lower(trim(active_status)) = 'active') AS active_headcount
FROM c WHERE rn = 1 GROUP BY ALL
"""

# Runs of consecutive equal versions merged into one version; versions of a key are
# ordered by start, datepart and load time, then by every other column, nulls first.
_CARRIED_LIST = ", ".join(f"r.{c}" for c in CARRIED)
_VERSION_TIES = ", ".join(f"{c} NULLS FIRST" for c in CARRIED + ["active_ind", "effective_enddate"])
HISTORY_COLLAPSE_UNCHANGED_VERSIONS_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_startdate NULLS FIRST,
            datepart NULLS FIRST, load_datetime NULLS FIRST, {_VERSION_TIES}) AS pos
  FROM employee_history
),
s AS (
  SELECT o.*, CASE WHEN p.employee_id IS NULL THEN 1
    WHEN (o.first_name, o.middle_name, o.last_name, o.preferred_first_name, o.preferred_middle_name,
          o.preferred_last_name, o.user_name, o.phone_number, o.home_phone_number, o.office_address, o.email_work,
          o.primary_work_email, o.location, o.location_code, o.location_address_country, o.location_reference_id,
          o.drop_code, o.affiliate, o.hub, o.position_id, o.position_title, o.previous_system_id, o.domain,
          o.is_manager, o.hire_date, o.original_hire_date, o.job_title, o.job_classification_id, o.job_code,
          o.job_family, o.job_family_group, o.active_status, o.contract_end_date, o.supplier, o.secondary_vendor,
          o.manager_employee_id, o.supervisory_org_name, o.supervisory_organization_id, o.time_type, o.worker_type,
          o.cost_center_id, o.cost_centre, o.cost_center_name, o.worker_sub_type, o.contingent_worker_supplier,
          o.currently_active, o.retiree, o.rsa_unique_personel_id, o.rsa_email_work)
     IS NOT DISTINCT FROM
         (p.first_name, p.middle_name, p.last_name, p.preferred_first_name, p.preferred_middle_name,
          p.preferred_last_name, p.user_name, p.phone_number, p.home_phone_number, p.office_address, p.email_work,
          p.primary_work_email, p.location, p.location_code, p.location_address_country, p.location_reference_id,
          p.drop_code, p.affiliate, p.hub, p.position_id, p.position_title, p.previous_system_id, p.domain,
          p.is_manager, p.hire_date, p.original_hire_date, p.job_title, p.job_classification_id, p.job_code,
          p.job_family, p.job_family_group, p.active_status, p.contract_end_date, p.supplier, p.secondary_vendor,
          p.manager_employee_id, p.supervisory_org_name, p.supervisory_organization_id, p.time_type, p.worker_type,
          p.cost_center_id, p.cost_centre, p.cost_center_name, p.worker_sub_type, p.contingent_worker_supplier,
          p.currently_active, p.retiree, p.rsa_unique_personel_id, p.rsa_email_work)
    THEN 0 ELSE 1 END AS new_run
  FROM o LEFT JOIN o p ON p.employee_id = o.employee_id AND p.pos = o.pos - 1
),
r AS (SELECT *, sum(new_run) OVER (PARTITION BY employee_id ORDER BY pos) AS run FROM s),
e AS (SELECT employee_id, run, arg_max(effective_enddate, pos) AS end_, arg_max(active_ind, pos) AS flag_,
             min(pos) AS first_pos FROM r GROUP BY employee_id, run)
SELECT r.employee_id, {_CARRIED_LIST}, e.flag_ AS active_ind, r.effective_startdate, e.end_ AS effective_enddate,
       r.load_datetime, r.datepart
FROM r JOIN e ON r.employee_id = e.employee_id AND r.run = e.run AND r.pos = e.first_pos
"""

# Per-attribute changes between consecutive distinct versions of each employee.
def _attr_text(c: str) -> str:
    if CARRIED_TYPES[c] == "timestamp":
        return f"strftime({c}, '%Y-%m-%d %H:%M:%S') AS {c}"
    if CARRIED_TYPES[c] == "int":
        return f"CAST({c} AS VARCHAR) AS {c}"
    return c


ATTRIBUTE_CHANGE_LOG_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM employee_history),
o AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY effective_startdate NULLS FIRST,
            datepart NULLS FIRST, load_datetime NULLS FIRST, {_VERSION_TIES}) AS pos
  FROM v
),
t AS (SELECT employee_id, effective_startdate, pos, {", ".join(_attr_text(c) for c in CARRIED)} FROM o),
u AS (SELECT * FROM t UNPIVOT INCLUDE NULLS (val FOR attribute IN ({", ".join(CARRIED)})))
SELECT cur.employee_id, cur.effective_startdate, cur.attribute, prev.val AS old_value, cur.val AS new_value
FROM u cur JOIN u prev
  ON prev.employee_id = cur.employee_id AND prev.pos = cur.pos - 1 AND prev.attribute = cur.attribute
WHERE cur.val IS DISTINCT FROM prev.val
"""

# Versions followed by a gap of more than a day.
HISTORY_GAP_REPORT_SQL = """
SELECT employee_id, effective_startdate, effective_enddate, next_startdate,
       CAST(floor((epoch_us(next_startdate) - epoch_us(effective_enddate)) / 1000000) AS BIGINT) AS gap_seconds
FROM (
  SELECT *, lead(effective_startdate) OVER (
    PARTITION BY employee_id
    ORDER BY effective_startdate, datepart, load_datetime NULLS FIRST, effective_enddate) AS next_startdate
  FROM (SELECT DISTINCT * FROM employee_history)
) WHERE next_startdate - effective_enddate > INTERVAL 24 HOUR
"""

# Periods in which an account's details stayed the same.
_DETAILS = '"USER_ID", "EMAIL_ADDRESS", "TITLE", "DEPARTMENT", "LOCATION", "JOB_STATUS", "IS_TERMINATED", "SUPERVISOR_ID"'
IDENTITY_ACCOUNT_HISTORY_SQL = f"""
WITH d AS (
  SELECT try_strptime(regexp_extract(file_name, '([0-9]{{8}})', 1), '%Y%m%d')::DATE AS day, * FROM identity_accounts
), days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS no, lead(day) OVER (ORDER BY day) AS next_day
  FROM (SELECT DISTINCT day FROM d WHERE day IS NOT NULL)
), s AS (
  SELECT * FROM d JOIN days USING (day)
  QUALIFY row_number() OVER (PARTITION BY day, "ID" ORDER BY "Load_Datetime" DESC NULLS LAST, "UPN" NULLS FIRST,
    "EMAIL_ADDRESS" NULLS FIRST, "ADDRESS" NULLS FIRST, {_DETAILS.replace(",", " NULLS FIRST,")} NULLS FIRST) = 1
), r AS (
  SELECT *, no - row_number() OVER (PARTITION BY "ID", {_DETAILS} ORDER BY no) AS island FROM s
)
SELECT "ID", {_DETAILS}, min(day) AS valid_from,
       CASE WHEN count(next_day) = count(*) THEN max(next_day) END AS valid_to, count(*) AS n_snapshots
FROM r GROUP BY "ID", {_DETAILS}, island
"""

# Moves between organisations per month.
ORG_CHANGES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', effective_startdate) AS DATE) AS month, left_id AS from_organization_id,
       supervisory_organization_id AS to_organization_id, count(*) AS n_moves, count(DISTINCT employee_id) AS n_employees
FROM (
  SELECT *, lag(supervisory_organization_id) OVER (
    PARTITION BY employee_id
    ORDER BY effective_startdate, datepart, load_datetime NULLS FIRST, supervisory_organization_id) AS left_id
  FROM (SELECT DISTINCT * FROM employee_org_history WHERE supervisory_organization_id IS NOT NULL)
) WHERE left_id <> supervisory_organization_id GROUP BY ALL
"""

ALL: dict[str, str] = {
    "identity_account_history": IDENTITY_ACCOUNT_HISTORY_SQL,
    "history_gap_report": HISTORY_GAP_REPORT_SQL,
    "org_changes_by_month": ORG_CHANGES_BY_MONTH_SQL,
    "active_versions": ACTIVE_VERSIONS_SQL,
    "feed_watermarks": FEED_WATERMARKS_SQL,
    "control_records_per_snapshot": CONTROL_RECORDS_PER_SNAPSHOT_SQL,
    "hr_late_deliveries": HR_LATE_DELIVERIES_SQL,
    "hr_resent_files": HR_RESENT_FILES_SQL,
    "identity_service_accounts_by_department": IDENTITY_SERVICE_ACCOUNTS_BY_DEPARTMENT_SQL,
    "identity_user_id_compact": IDENTITY_USER_ID_COMPACT_SQL,
    "identity_duplicate_accounts": IDENTITY_DUPLICATE_ACCOUNTS_SQL,
    "identity_user_id_conflicts": IDENTITY_USER_ID_CONFLICTS_SQL,
    "identity_latest_per_account": IDENTITY_LATEST_PER_ACCOUNT_SQL,
    "current_employee_snapshot": CURRENT_EMPLOYEE_SNAPSHOT_SQL,
    "email_mismatch_report": EMAIL_MISMATCH_REPORT_SQL,
    "employee_directory": EMPLOYEE_DIRECTORY_SQL,
    "identity_dates_typed": IDENTITY_DATES_TYPED_SQL,
    "identity_snapshot_diff": IDENTITY_SNAPSHOT_DIFF_SQL,
    "history_as_of": HISTORY_AS_OF_SQL,
    "history_changes_between": HISTORY_CHANGES_BETWEEN_SQL,
    "history_integrity_report": HISTORY_INTEGRITY_REPORT_SQL,
    "headcount_by_org_month": HEADCOUNT_BY_ORG_MONTH_SQL,
    "history_collapse_unchanged_versions": HISTORY_COLLAPSE_UNCHANGED_VERSIONS_SQL,
    "attribute_change_log": ATTRIBUTE_CHANGE_LOG_SQL,
}
