"""Ranks over a whole table without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacewatch.session import fresh_path


def with_rank(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add the place of every row (int, from 1) in ``order``, which must leave no ties.

    The rows are dealt to ranges of the order and stored with the number of their range.  Each
    range is ranked by itself and starts where the counts of the earlier ranges end.
    """
    spark = rows.sparkSession
    path = fresh_path(spark, "ranked")
    rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    counts = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One number per range: as many as there are shuffle partitions, whatever the number of rows.
    every = counts.agg(F.sort_array(F.collect_list(F.struct("_range", "_n"))).alias("every"))
    earlier = lambda i: F.aggregate(F.slice("every", 1, i), F.lit(0).cast("bigint"), lambda total, r: total + r["_n"])
    before = every.select(
        F.inline(F.transform("every", lambda r, i: F.struct(r["_range"].alias("_range"), earlier(i).alias("_before"))))
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return dealt.join(before, "_range").withColumn(name, (F.col("_before") + within).cast("int")).drop("_range", "_before")
