import pytest

from roomsafe.plans import approx as plans
from tests.compare import duck

DATASETS = ["sf0001", "odd"]


def _exact(con, sql):
    return {tuple(r[:-1]): r[-1] for r in con.execute(sql).fetchall()}


@pytest.mark.parametrize("which", DATASETS)
def test_distinct_attendees_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = _exact(duck(folder), "SELECT floor, room, date_trunc('month', date)::DATE, count(DISTINCT eid) FROM attendance GROUP BY ALL")
    got = {(r.floor, r.room, r.month): r.distinct_attendees for r in plans.approx_distinct_attendees_monthly(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 50 else abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("which", DATASETS)
def test_daily_declarers_within_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = _exact(
        duck(folder),
        "SELECT date, count(DISTINCT eid) FROM health_declarations WHERE temp BETWEEN 34 AND 43 "
        "AND eid IN (SELECT eid FROM employees) GROUP BY date",
    )
    got = {(r.date,): r.people for r in plans.approx_daily_declarers(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 50 else abs(got[k] - n) <= 0.03 * n


@pytest.mark.parametrize("which", DATASETS)
def test_quantiles_within_rank_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    rows = con.execute(
        "WITH h AS (SELECT eid, date, arg_max(temp, request_id) AS temp FROM health_declarations "
        "WHERE temp BETWEEN 34 AND 43 AND eid IN (SELECT eid FROM employees) GROUP BY eid, date) "
        "SELECT e.did, date_trunc('month', h.date)::DATE, list(CAST(h.temp AS DOUBLE) ORDER BY h.temp) "
        "FROM h JOIN employees e USING (eid) GROUP BY ALL"
    ).fetchall()
    groups = {(d, m): temps for d, m, temps in rows}
    got = {(r.did, r.month): r for r in plans.approx_temperature_quantiles(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for k, temps in groups.items():
        n = len(temps)
        assert got[k].n == n
        for value, q in ((got[k].median, 0.5), (got[k].p95, 0.95)):
            assert value in temps
            lo = sum(t < value for t in temps)
            hi = sum(t <= value for t in temps)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("which", DATASETS)
def test_heavy_rooms_bounds(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = _exact(duck(folder), "SELECT floor, room, count(*) FROM attendance GROUP BY ALL")
    total = sum(exact.values())
    got = {(r.floor, r.room): r.rows for r in plans.approx_heavy_rooms(spark, folder).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.005 * total:
            assert k not in got
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.01 * exact[k]
