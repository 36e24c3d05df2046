"""Outbreak graphs over fever cases: clusters, reach by hops and chains of infection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsafe.functions.components import connected_components
from roomsafe.operators.slots import SLOT
from roomsafe.operators.tracing import QUARANTINE_DAYS, exposure_sites, index_cases, sites_of, window_dates
from roomsafe.session import cut_lineage
from roomsafe.sources import Tables


def contact_clusters(tables: Tables) -> DataFrame:
    """Outbreak clusters: fever cases linked by sitting in the same approved slot within a window.

    Everyone with a fever in an exposed slot is linked to one of them, so links grow with attendance and not
    with the pairs of a slot.
    """
    cases = index_cases(tables).select(F.col("index_eid").alias("node")).distinct()
    sites = exposure_sites(tables).select(*SLOT).distinct()
    seated = tables.attendance.select(F.col("eid").alias("node"), *SLOT).join(cases, "node", "left_semi").join(sites, SLOT, "left_semi").distinct()
    first = seated.groupBy(*SLOT).agg(F.min("node").alias("v"))
    edges = seated.withColumnRenamed("node", "u").join(first, SLOT).select("u", "v")
    comp = connected_components(cases, edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("eid"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def exposure_hops(tables: Tables) -> DataFrame:
    """People one and exactly two shared-slot steps from each fever case within its window.

    Frontiers are expanded with equi-joins on (person, date) and on the
    slot, deduplicating per case after every step, so each step's size is
    the number of distinct (case, person) or (case, slot) pairs reached.
    """
    cases = index_cases(tables)
    case = ["index_eid", "trace_date"]
    att = tables.attendance.select("eid", *SLOT)
    window = cases.select(*case, F.explode(window_dates(F.col("trace_date"))).alias("date"))

    def slots_of(people: DataFrame) -> DataFrame:
        return people.join(window, case).join(att, ["eid", "date"]).select(*case, *SLOT).distinct()

    def people_at(slots: DataFrame) -> DataFrame:
        return slots.join(att, SLOT).select(*case, "eid").distinct()

    start = cases.select(*case, F.col("index_eid").alias("eid"))
    hop1 = cut_lineage(people_at(slots_of(start)).filter(F.col("eid") != F.col("index_eid")))
    hop2 = (
        people_at(slots_of(hop1))
        .filter(F.col("eid") != F.col("index_eid"))
        .join(hop1, [*case, "eid"], "left_anti")
    )
    n1 = hop1.groupBy(*case).agg(F.count("*").alias("hop1"))
    n2 = hop2.groupBy(*case).agg(F.count("*").alias("hop2"))
    zero = F.lit(0).cast("bigint")
    return (
        cases.join(n1, case, "left")
        .join(n2, case, "left")
        .select(*case, F.coalesce(F.col("hop1"), zero).alias("hop1"), F.coalesce(F.col("hop2"), zero).alias("hop2"))
    )


def _likely_sources(onsets: DataFrame, tables: Tables) -> DataFrame:
    """(eid, source_eid) of every case that sat with an earlier one.

    Cases with the same onset are alike as sources but for their ids, so each slot keeps one of them per onset,
    at most one for each day of the look-back window.  No pairs of cases are formed.
    """
    infectious = (
        sites_of(onsets.withColumnRenamed("onset", "trace_date"), tables, [])
        .groupBy(*SLOT, F.col("trace_date").alias("source_onset"))
        .agg(F.min("eid").alias("source_eid"))
    )
    return (
        tables.attendance.select("eid", *SLOT)
        .join(onsets, "eid")
        .join(infectious, SLOT)
        .filter(F.date_diff("onset", "source_onset").between(1, QUARANTINE_DAYS))
        .groupBy("eid")
        .agg(F.max(F.struct("source_onset", (-F.col("source_eid")).alias("id"))).alias("latest"))
        .select("eid", (-F.col("latest.id")).alias("source_eid"))
    )


def infection_chains(tables: Tables) -> DataFrame:
    """Every fever case with its likely source, the first case of its chain and the steps from there.

    A case starts with a person's first fever.  Its source is a case that began 1 to 7 days earlier and sat in the
    same approved slot in the three days before falling ill itself: the latest such case, then the one with the
    lowest id.  A case without a source is the first of its chain, at generation 0.  ``infected`` counts the cases
    that have this one as their source.

    Each round doubles the steps looked back, so rounds grow with the logarithm of the longest chain; cases that have reached
    their chain's first case take no further part.
    """
    onsets = cut_lineage(index_cases(tables).groupBy(F.col("index_eid").alias("eid")).agg(F.min("trace_date").alias("onset")))
    sources = cut_lineage(onsets.join(_likely_sources(onsets, tables), "eid", "left"))
    step = F.col("source_eid").isNotNull()
    reached = sources.select("eid", F.coalesce("source_eid", "eid").alias("first_eid"), step.cast("int").alias("generation"), (~step).alias("done"))
    while not reached.filter("NOT done").isEmpty():
        ahead = reached.select(F.col("eid").alias("first_eid"), F.col("first_eid").alias("next"), F.col("generation").alias("more"), F.col("done").alias("ended"))
        moved = reached.filter("NOT done").join(ahead, "first_eid").select(
            "eid", F.col("next").alias("first_eid"), (F.col("generation") + F.col("more")).alias("generation"), F.col("ended").alias("done")
        )
        reached = cut_lineage(reached.filter("done").unionByName(moved))
    infected = sources.filter(step).groupBy(F.col("source_eid").alias("eid")).agg(F.count("*").alias("infected"))
    return (
        sources.join(reached, "eid")
        .join(infected, "eid", "left")
        .select("eid", "onset", "source_eid", "first_eid", "generation", F.coalesce("infected", F.lit(0).cast("bigint")).alias("infected"))
    )
