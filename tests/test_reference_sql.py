"""Queries against independent DuckDB statements of their results."""

import pytest

from hrledger.plans import queries as q
from hrledger.plans import reference_sql as ref
from tests.helpers import assert_same_rows

CASES = [
    (q.active_versions, ref.ACTIVE_VERSIONS_SQL),
    (q.feed_watermarks, ref.FEED_WATERMARKS_SQL),
    (q.control_records_per_snapshot, ref.CONTROL_RECORDS_PER_SNAPSHOT_SQL),
    (q.hr_late_deliveries, ref.HR_LATE_DELIVERIES_SQL),
    (q.hr_resent_files, ref.HR_RESENT_FILES_SQL),
    (q.identity_service_accounts_by_department, ref.IDENTITY_SERVICE_ACCOUNTS_BY_DEPARTMENT_SQL),
    (q.identity_user_id_compact, ref.IDENTITY_USER_ID_COMPACT_SQL),
    (q.identity_duplicate_accounts, ref.IDENTITY_DUPLICATE_ACCOUNTS_SQL),
    (q.identity_user_id_conflicts, ref.IDENTITY_USER_ID_CONFLICTS_SQL),
    (q.identity_latest_per_account, ref.IDENTITY_LATEST_PER_ACCOUNT_SQL),
    (q.current_employee_snapshot, ref.CURRENT_EMPLOYEE_SNAPSHOT_SQL),
    (q.email_mismatch_report, ref.EMAIL_MISMATCH_REPORT_SQL),
    (q.employee_directory, ref.EMPLOYEE_DIRECTORY_SQL),
    (q.identity_dates_typed, ref.IDENTITY_DATES_TYPED_SQL),
    (q.identity_snapshot_diff, ref.IDENTITY_SNAPSHOT_DIFF_SQL),
    (q.history_as_of, ref.HISTORY_AS_OF_SQL),
    (q.history_changes_between, ref.HISTORY_CHANGES_BETWEEN_SQL),
    (q.history_integrity_report, ref.HISTORY_INTEGRITY_REPORT_SQL),
    (q.headcount_by_org_month, ref.HEADCOUNT_BY_ORG_MONTH_SQL),
    (q.history_collapse_unchanged_versions, ref.HISTORY_COLLAPSE_UNCHANGED_VERSIONS_SQL),
    (q.attribute_change_log, ref.ATTRIBUTE_CHANGE_LOG_SQL),
    (q.identity_account_history, ref.IDENTITY_ACCOUNT_HISTORY_SQL),
    (q.history_gap_report, ref.HISTORY_GAP_REPORT_SQL),
    (q.org_changes_by_month, ref.ORG_CHANGES_BY_MONTH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(query(spark, folder), folder, sql)
