"""First-come, first-served allocation of limited resources to all-or-nothing requests.

Each request needs one unit of several resources (a seat in a slot, a
person's hour, a slot to book) and is accepted only if it gets all of them;
earlier requests (lower ``request_id``) win.  Deciding requests one at a time
is sequential, so the decision runs in rounds over the undecided requests:

* a request needing a resource whose remaining supply is already used up by
  accepted requests is rejected;
* among the rest, a request whose rank on every resource fits the remaining
  supply is accepted, because even if every earlier surviving competitor is
  accepted it still fits.

Rejections are applied before ranking within the same round, so a request
is never held back by a competitor that is already lost.  The earliest
undecided request is always settled, so the rounds end; in practice a round
settles nearly everything and the rounds follow the depth of conflict
chains.  Ranks are running counts bucketed by request id, so a hot resource
(a full training-day slot) is spread over many tasks.  Each round's verdicts,
usage and remaining requests are checkpointed to keep lineage short and
survive lost executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsafe.functions.ordering import running_total
from roomsafe.session import cut_lineage


def allocate(needs: DataFrame, supply: DataFrame) -> DataFrame:
    """Decide requests; return (request_id, accepted boolean).

    ``needs``: (request_id, resource) rows, one per unit needed.
    ``supply``: (resource, supply) remaining units before any request; a
    resource absent from ``supply`` is unlimited.
    """
    spark = needs.sparkSession
    limited = cut_lineage(
        needs.select("request_id", "resource").distinct().join(supply.select("resource", "supply"), "resource")
    )
    all_ids = needs.select("request_id").distinct()
    # Requests needing no limited resource are accepted outright.
    free = all_ids.join(limited.select("request_id").distinct(), "request_id", "left_anti").select(
        "request_id", F.lit(True).alias("accepted")
    )
    verdicts = [spark.createDataFrame([], "request_id BIGINT, accepted BOOLEAN")]
    used_parts = [spark.createDataFrame([], "resource STRING, used BIGINT")]
    pending = limited
    undecided = pending.select("request_id").distinct().count()
    while undecided > 0:
        used = reduce(DataFrame.unionByName, used_parts).groupBy("resource").agg(F.sum("used").alias("used"))
        left = pending.join(used, "resource", "left").withColumn(
            "remaining", F.col("supply") - F.coalesce(F.col("used"), F.lit(0))
        )
        lost = left.filter(F.col("remaining") <= 0).select("request_id").distinct()
        ranked = running_total(left.join(lost, "request_id", "left_anti"), "request_id", F.lit(1), "rank", by=["resource"])
        won = (
            ranked.groupBy("request_id")
            .agg(F.min((F.col("rank") <= F.col("remaining")).cast("int")).alias("fits"))
            .filter(F.col("fits") == 1)
            .select("request_id", F.lit(True).alias("accepted"))
        )
        verdict = cut_lineage(lost.select("request_id", F.lit(False).alias("accepted")).unionByName(won))
        settled = verdict.count()
        if settled == 0:
            raise RuntimeError("allocation made no progress; request ids must be unique per resource")
        verdicts.append(verdict)
        undecided -= settled
        if undecided == 0:
            break
        newly = pending.join(verdict.filter("accepted").select("request_id"), "request_id", "left_semi")
        used_parts.append(cut_lineage(newly.groupBy("resource").agg(F.count("*").alias("used"))))
        pending = cut_lineage(pending.join(verdict.select("request_id"), "request_id", "left_anti"))
    return free.unionByName(reduce(DataFrame.unionByName, verdicts))
