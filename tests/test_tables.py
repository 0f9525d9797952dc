"""Tables survive failed rebuilds, and a large date is written by several tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyfold.functions.columns import day_label
from skyfold.session import new_run_dir
from skyfold.sources import tables


def test_failed_rebuild_leaves_the_old_table(spark):
    path = new_run_dir(spark, "test-replace") + "/t"
    tables.replace_table(spark, spark.range(5), path)
    broken = spark.range(3).withColumn("id", F.raise_error(F.lit("stop")).cast("long"))
    with pytest.raises(Exception, match="stop"):
        tables.replace_table(spark, broken, path)
    assert tables.read_table(spark, path, spark.range(1).schema).count() == 5
    assert tables.replace_table(spark, spark.range(7), path).count() == 7


def test_table_that_was_never_written_is_empty(spark):
    path = new_run_dir(spark, "test-absent")
    assert tables.read_table(spark, path, spark.range(1).schema).count() == 0


def test_tables_published_together_appear_at_once(spark):
    root, schema = new_run_dir(spark, "test-publish"), spark.range(1).schema

    def sizes():
        return [tables.read_table(spark, f"{root}/{name}", schema).count() for name in ("a", "b")]

    built = {name: tables.build_table(spark.range(3), f"{root}/{name}") for name in ("a", "b")}
    assert sizes() == [0, 0]
    tables.publish(spark, root, built)
    assert sizes() == [3, 3]
    # A run that stops between two tables leaves the published ones.
    tables.build_table(spark.range(9), f"{root}/a")
    assert sizes() == [3, 3]
    tables.append(spark.range(2), f"{root}/a")
    assert sizes() == [5, 3]


def test_only_the_last_two_of_many_replacements_stay(spark):
    root = new_run_dir(spark, "test-copies")
    for n in range(5):
        tables.replace_table(spark, spark.range(n), f"{root}/t")
    assert len([f for f in tables.folders(spark, root) if f.startswith("t.")]) == 2
    assert tables.read_table(spark, f"{root}/t", spark.range(1).schema).count() == 4


def test_far_off_dates_share_a_few_labels(spark):
    days = spark.range(-800_000, 20_000_000, 9_973).select(F.date_from_unix_date(F.col("id").cast("int")).alias("day"))
    labels = [r[0] for r in days.where("year(day) not between 2000 and 2099").select(day_label(F.col("day"))).distinct().collect()]
    assert len(labels) == 32
    one = spark.sql("select date'2025-11-01' as day union all select null").select(day_label(F.col("day"))).collect()
    assert {r[0] for r in one} == {"2025-11-01", None}


def test_a_date_of_a_new_table_is_one_file(spark, tmp_path):
    rows = spark.range(400, numPartitions=8).selectExpr("id", "cast(id % 3 as string) as day")
    folder = tmp_path / tables.build_table(rows, f"{tmp_path}/t", "day")
    assert [len(list(day.glob("*.parquet"))) for day in folder.glob("day=*")] == [1, 1, 1]


def test_chosen_partitions_are_read_with_their_label(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "n long, day string")
    tables.replace_table(spark, rows, f"{tmp_path}/t", "day")
    for labels, want in ((["a", None, "absent"], [(1, "a"), (2, None)]), (["absent"], [])):
        got = tables.read_partitions(spark, f"{tmp_path}/t", rows.schema, "day", labels)
        assert sorted(tuple(r) for r in got.collect()) == want
