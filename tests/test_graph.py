import collections
import datetime as dt
from decimal import Decimal

import pytest

from roomsafe.operators.graph import connected_components, infection_chains
from roomsafe.plans import graph as plans
from roomsafe.plans.tracing import CONTACT_TRACING_BY_SESSION_SQL
from roomsafe.sources import load_tables
from tests.compare import assert_same, duck


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = collections.defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, j) for j in range(101, 130)]
    nodes = list(range(1, 41)) + list(range(100, 130)) + [500]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node BIGINT"),
        spark.createDataFrame(chain[::-1] + star, "u BIGINT, v BIGINT"),
    )
    want = _components(nodes, chain + star)
    assert {r.node: r.component for r in got.collect()} == {n: c for n, (c, _) in want.items()}


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_clusters_equal_union_find(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    pairs = con.execute(f"SELECT index_eid, cc_eid FROM ({CONTACT_TRACING_BY_SESSION_SQL})").fetchall()
    cases = {
        r[0]
        for r in con.execute(
            "SELECT DISTINCT eid FROM (SELECT eid, date, arg_max(temp, request_id) t FROM health_declarations "
            "WHERE temp BETWEEN 34 AND 43 AND eid IN (SELECT eid FROM employees) GROUP BY eid, date) WHERE t > 37.5"
        ).fetchall()
    }
    want = _components(cases, [(u, v) for u, v in pairs if v in cases])
    got = {r.eid: (r.cluster_id, r.cluster_size) for r in plans.contact_clusters(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_exposure_hops_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(plans.exposure_hops(spark, folder), duck(folder), plans.EXPOSURE_HOPS_SQL)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_infection_chains_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(plans.infection_chains(spark, folder), duck(folder), plans.INFECTION_CHAINS_SQL)


def test_a_long_chain_is_followed_to_its_first_case(spark, sf0001):
    """Made-up rows: each person meets the next one a day before falling ill; two others meet, but fall ill together."""
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    seats = [(eid, 1, 1, day(n), 9) for n in range(20) for eid in (n, n + 1)] + [(eid, 1, 2, day(3), 9) for eid in (50, 51)]
    fevers = [(n, day(n + 1)) for n in range(21)] + [(50, day(4)), (51, day(4)), (0, day(15))]
    tables = load_tables(spark, sf0001)
    make = lambda rows, name: spark.createDataFrame(rows, getattr(tables, name).schema)
    tables = tables.replace(
        employees=make([(eid, 1, "P", None, None, None, None, None, None) for eid in [*range(21), 50, 51]], "employees"),
        meeting_rooms=make([(1, 1, None, 1), (1, 2, None, 1)], "meeting_rooms"),
        room_bookings=make([(*slot, 0, 1) for slot in sorted({s[1:] for s in seats})], "room_bookings"),
        attendance=make(seats, "attendance"),
        health_declarations=make([(n, eid, date, Decimal(39), dt.datetime(2024, 2, 1)) for n, (eid, date) in enumerate(fevers)], "health_declarations"),
    )
    got = {tuple(r) for r in infection_chains(tables).collect()}
    chain = {(n, day(n + 1), n - 1 if n else None, 0, n, int(n < 20)) for n in range(21)}
    assert got == chain | {(eid, day(4), None, eid, 0, 0) for eid in (50, 51)}
    assert infection_chains(tables.replace(health_declarations=tables.health_declarations.limit(0))).count() == 0
