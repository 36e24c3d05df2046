import pytest

from roomsafe.plans import analytics as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.room_utilization_daily, plans.ROOM_UTILIZATION_DAILY_SQL, False),
    (plans.department_usage_monthly, plans.DEPARTMENT_USAGE_MONTHLY_SQL, False),
    (plans.hourly_occupancy_profile, plans.HOURLY_OCCUPANCY_PROFILE_SQL, False),
    (plans.approval_backlog, plans.APPROVAL_BACKLOG_SQL, False),
    (plans.top_rooms_by_attendance, plans.TOP_ROOMS_BY_ATTENDANCE_SQL, True),
    (plans.busiest_employees, plans.BUSIEST_EMPLOYEES_SQL, True),
    (plans.quarantine_roster, plans.QUARANTINE_ROSTER_SQL, False),
    (plans.quarantine_impact_by_department, plans.QUARANTINE_IMPACT_BY_DEPARTMENT_SQL, False),
    (plans.department_headcount, plans.DEPARTMENT_HEADCOUNT_SQL, False),
    (plans.fever_daily_summary, plans.FEVER_DAILY_SUMMARY_SQL, False),
    (plans.declaration_coverage_by_department, plans.DECLARATION_COVERAGE_BY_DEPARTMENT_SQL, False),
    (plans.late_declarations, plans.LATE_DECLARATIONS_SQL, False),
    (plans.temperature_corrections, plans.TEMPERATURE_CORRECTIONS_SQL, False),
    (plans.validate_room_requests, plans.VALIDATE_ROOM_REQUESTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_analytics_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql, ordered=ordered)
