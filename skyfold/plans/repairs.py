"""Jobs that repair the landing store."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from skyfold.operators import landing_repairs as repairs
from skyfold.plans.inputs import Inputs
from skyfold.schemas import TABLE_SCHEMAS
from skyfold.session import new_run_dir
from skyfold.sources import tables


def run_quarantine_invented_documents(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Set documents with invented values apart, and report per day how they distort the data.

    Writes ``invented_documents``, ``current_weather`` and ``forecasts`` (both
    without them) under ``target_dir``, by default a new folder; readers find
    all three at once.
    """
    i = Inputs(spark, base_dir)
    target = target_dir or new_run_dir(spark, "clean-landing")
    marked = {table: repairs.mark_invented(i.table(table), table) for table in repairs.SOURCES}
    invented = [docs.where("invented").drop("invented").withColumn("source", F.lit(repairs.SOURCES[table][0]))
                for table, docs in marked.items()]
    apart = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), invented)
    built = {"invented_documents": tables.build_table(apart, f"{target}/invented_documents")}
    for table, docs in marked.items():
        built[table] = tables.build_table(docs.where("not invented").drop("invented"), f"{target}/{table}")
    tables.publish(spark, target, built)
    return repairs.invented_by_day(marked)


def restore_landing(spark: SparkSession, raw: dict[str, DataFrame], landing_dir: str) -> DataFrame:
    """Append documents that only the raw layer still has to the landing tables, and return them.

    ``raw`` holds the raw copies by landing table.  Those that can't be restored
    are listed with a reason in ``unrestorable_documents``.  Only ids are
    compared with the landing tables; of the raw text, only that of missing ids
    is parsed.
    """
    typed = []
    for table, copies in raw.items():
        landed = tables.read_table(spark, f"{landing_dir}/{table}", TABLE_SCHEMAS[table]).select(F.col("_id").alias("id"))
        # Written first: Spark then knows the size of the list, and need not shuffle the text to look it up.
        missing = tables.materialize(spark, copies.select("id").join(landed, "id", "left_anti").distinct(), "missing-ids")
        typed.append(repairs.type_lost_documents(copies.join(missing, "id", "left_semi"), table))
    lost = tables.materialize(spark, reduce(DataFrame.unionByName, typed), "lost-documents")
    tables.replace_table(spark, lost.where("reason is not null").select("source", "_id", "reason"),
                         f"{landing_dir}/unrestorable_documents")
    restored = lost.where("reason is null").drop("reason")
    for table in raw:
        tables.append(repairs.as_landing(restored, table), f"{landing_dir}/{table}")
    return restored


def run_restore_landing_documents(spark: SparkSession, base_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Restore lost landing documents in the landing store at ``landing_dir``, by default a new copy of the given one."""
    i = Inputs(spark, base_dir)
    target = landing_dir or new_run_dir(spark, "landing")
    for table in repairs.SOURCES:
        if not tables.exists(spark, f"{target}/{table}"):
            tables.replace_table(spark, i.table(table), f"{target}/{table}")
    return restore_landing(spark, {t: i.table(f"raw_{t}") for t in repairs.SOURCES}, target)
