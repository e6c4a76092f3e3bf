"""Which dimensions explain most of a measure's variation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.exprs import col, squeeze_space


def explained_variation(df: DataFrame, measures: list[str], dimensions: list[str]) -> DataFrame:
    """Share of each measure's variation that lies between a dimension's groups, adjusted for their number.

    Labels that differ only in case or white space are one group.  Counts, means and variances by
    dimension and label are taken for all pairs in one aggregation, and the groups' figures then
    give those of the whole.  ``explained`` is null with no more rows than groups or where all
    values are equal; it falls below 0 if the groups explain less than chance would.
    """
    cells = df.select(*(col(m).cast("double").alias(f"m{i}") for i, m in enumerate(measures)), F.posexplode(F.array(*(
        F.lower(squeeze_space(col(d).cast("string"))) for d in dimensions))).alias("d", "label")).where("label is not null")
    figures = [F.struct(F.lit(i).alias("m"), F.count(f"m{i}").alias("n"), F.avg(f"m{i}").alias("mean"), F.var_pop(f"m{i}").alias("spread"),
                        F.min(f"m{i}").alias("low"), F.max(f"m{i}").alias("high")) for i in range(len(measures))]
    groups = cells.groupBy("d", "label").agg(F.array(*figures).alias("f")).select("d", F.inline("f")).where("n > 0")
    # The variance of the groups' means, each as often as it has rows, comes from sums around a fixed
    # point near them, so that large values don't drown it.
    near = groups.groupBy("d", "m").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("center"))
    away = F.col("mean") - F.col("center")
    pairs = groups.join(near, ["d", "m"]).groupBy("d", "m").agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("spread")).alias("within"),
        F.sum(F.col("n") * away * away).alias("between"), (F.min("low") == F.max("high")).alias("constant"))
    whole = F.try_divide(F.col("within") + F.col("between"), F.col("n") - 1)
    share = 1 - F.try_divide(F.try_divide("within", F.col("n") - F.col("groups")), whole)
    explained = F.when((F.col("n") > F.col("groups")) & ~F.col("constant"), F.when(F.col("groups") == 1, 0.0).otherwise(share))
    spark = df.sparkSession
    names = spark.createDataFrame([(i, j, m, d) for i, m in enumerate(measures) for j, d in enumerate(dimensions)],
                                  "m int, d int, measure string, dimension string")
    order = Window.partitionBy("measure").orderBy(F.col("explained").desc_nulls_last(), "d")
    return (names.join(pairs, ["m", "d"], "left").withColumn("explained", explained)
            .select("measure", "dimension", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("groups", F.lit(0)).alias("groups"),
                    "explained", F.row_number().over(order).alias("rank")))
