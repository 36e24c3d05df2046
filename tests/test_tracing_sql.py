import pytest

from roomsafe.plans import tracing as plans
from tests.compare import assert_same, duck

CASES = [
    (plans.exposure_sites, plans.EXPOSURE_SITES_SQL),
    (plans.contact_tracing, plans.CONTACT_TRACING_SQL),
    (plans.contact_tracing_by_session, plans.CONTACT_TRACING_BY_SESSION_SQL),
    (plans.exposure_by_room, plans.EXPOSURE_BY_ROOM_SQL),
    (plans.quarantine_contacts, plans.QUARANTINE_CONTACTS_SQL),
    (plans.quarantine_periods, plans.QUARANTINE_PERIODS_SQL),
    (plans.quarantine_purge, plans.QUARANTINE_PURGE_SQL),
    (plans.fever_purge, plans.FEVER_PURGE_SQL),
    (plans.resignation_purge, plans.RESIGNATION_PURGE_SQL),
    (plans.quarantine_gaps, plans.QUARANTINE_GAPS_SQL),
    (plans.contact_fever_rate, plans.CONTACT_FEVER_RATE_SQL),
    (plans.capacity_evictions, plans.CAPACITY_EVICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_tracing_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder), sql)


def test_by_session_contacts_are_room_hour_contacts(spark, sf0001):
    by_session = plans.contact_tracing_by_session(spark, sf0001).select("index_eid", "trace_date", "cc_eid")
    room_hour = plans.contact_tracing(spark, sf0001)
    assert by_session.subtract(room_hour).count() == 0
