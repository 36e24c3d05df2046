"""Standard runs of the outbreak graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomsafe.functions.health import HEALTH_ROWS_SQL
from roomsafe.operators import graph
from roomsafe.plans.tracing import CONTACT_TRACING_BY_SESSION_SQL
from roomsafe.sources import load_tables


def contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return graph.contact_clusters(load_tables(spark, folder))


def exposure_hops(spark: SparkSession, folder: str) -> DataFrame:
    return graph.exposure_hops(load_tables(spark, folder))


def infection_chains(spark: SparkSession, folder: str) -> DataFrame:
    return graph.infection_chains(load_tables(spark, folder))


EXPOSURE_HOPS_SQL = f"""
WITH h AS ({HEALTH_ROWS_SQL}), c AS (SELECT eid AS i, date AS t FROM h WHERE fever),
a AS (SELECT DISTINCT eid, floor, room, date, hour FROM attendance),
s1 AS (SELECT DISTINCT c.i, c.t, a.floor, a.room, a.date, a.hour FROM c JOIN a ON a.eid = c.i AND a.date >= c.t - 3 AND a.date < c.t),
p1 AS (SELECT DISTINCT s1.i, s1.t, a.eid FROM s1 JOIN a USING (floor, room, date, hour) WHERE a.eid <> s1.i),
s2 AS (SELECT DISTINCT p1.i, p1.t, a.floor, a.room, a.date, a.hour FROM p1 JOIN a ON a.eid = p1.eid AND a.date >= p1.t - 3 AND a.date < p1.t),
p2 AS (SELECT DISTINCT s2.i, s2.t, a.eid FROM s2 JOIN a USING (floor, room, date, hour)
       WHERE a.eid <> s2.i AND NOT EXISTS (SELECT 1 FROM p1 WHERE p1.i = s2.i AND p1.t = s2.t AND p1.eid = a.eid))
SELECT c.i AS index_eid, c.t AS trace_date,
       (SELECT count(*) FROM p1 WHERE p1.i = c.i AND p1.t = c.t) AS hop1,
       (SELECT count(*) FROM p2 WHERE p2.i = c.i AND p2.t = c.t) AS hop2
FROM c
"""

INFECTION_CHAINS_SQL = f"""
WITH RECURSIVE h AS ({HEALTH_ROWS_SQL}), c AS (SELECT eid, min(date) AS onset FROM h WHERE fever GROUP BY eid),
met AS ({CONTACT_TRACING_BY_SESSION_SQL}),
ranked AS (SELECT b.eid, a.eid AS source_eid, row_number() OVER (PARTITION BY b.eid ORDER BY a.onset DESC, a.eid) AS place
           FROM met JOIN c a ON a.eid = met.index_eid AND a.onset = met.trace_date JOIN c b ON b.eid = met.cc_eid
           WHERE b.onset - a.onset BETWEEN 1 AND 7),
s AS (SELECT c.eid, c.onset, r.source_eid FROM c LEFT JOIN ranked r ON r.eid = c.eid AND r.place = 1),
chain AS (SELECT eid, eid AS first_eid, 0 AS generation FROM s WHERE source_eid IS NULL
          UNION ALL SELECT s.eid, chain.first_eid, chain.generation + 1 FROM s JOIN chain ON s.source_eid = chain.eid)
SELECT s.eid, s.onset, s.source_eid, chain.first_eid, chain.generation,
       (SELECT count(*) FROM s other WHERE other.source_eid = s.eid) AS infected
FROM s JOIN chain USING (eid)
"""
