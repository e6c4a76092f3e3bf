"""Segmentation: k-means on standardized measures, and per-segment profiles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.functions.exprs import col
from tablescout.functions.quantiles import column_quantiles

MIN_ROWS = 20
MIN_MEASURES = 2


def choose_k(n: int) -> int:
    return min(4, max(2, n // 50))


def standardized_features(df: DataFrame, measures: list[str]) -> DataFrame:
    """Median-filled, mean/population-std scaled measures (a constant measure gives 0)."""
    med = column_quantiles(df, measures, [0.5])
    filled = [F.coalesce(col(m).cast("double"), F.lit(med[m][0])).alias(f"f{i}")
              for i, m in enumerate(measures)]
    base = df.select("*", *filled)
    stats = base.agg(*[F.avg(f"f{i}").alias(f"a{i}") for i in range(len(measures))],
                     *[F.stddev_pop(f"f{i}").alias(f"s{i}") for i in range(len(measures))]).collect()[0]
    scaled = []
    for i in range(len(measures)):
        sd = stats[f"s{i}"]
        mu = stats[f"a{i}"]
        scaled.append((F.lit(0.0) if not sd else (F.col(f"f{i}") - F.lit(mu)) / F.lit(sd)).alias(f"z{i}"))
    return base.select(*df.columns, *scaled)


def assign_segments(df: DataFrame, measures: list[str], starts: int = 10,
                    seed: int = 42) -> DataFrame:
    """Add ``segment_id``: the best of several seeded k-means runs (lowest within-cluster cost).

    Segment ids are renumbered by the first coordinate of their centroid so
    that runs are comparable.  With fewer than 2 measures or 20 rows every
    ``segment_id`` is null.  Each run goes on until no centre moves, so that every row ends
    up with the nearest one.
    """
    n = df.count()
    if len(measures) < MIN_MEASURES or n < MIN_ROWS:
        return df.withColumn("segment_id", F.lit(None).cast("int"))
    k = choose_k(n)
    feats = standardized_features(df, measures)
    zs = [f"z{i}" for i in range(len(measures))]
    vec = VectorAssembler(inputCols=zs, outputCol="__features").transform(feats)
    points = vec.select("__features").persist()
    points.count()

    def fit(start: int):
        model = KMeans(k=k, seed=seed + start, featuresCol="__features", maxIter=1000, tol=0.0).fit(points)
        return model.summary.trainingCost, start, model

    # Each step of a run is a short job, so the runs go side by side.
    with ThreadPoolExecutor(max_workers=starts) as pool:
        best = min(pool.map(fit, range(starts)), key=lambda r: r[:2])[2]
    points.unpersist()
    centers = best.clusterCenters()
    order = sorted(range(k), key=lambda c: tuple(centers[c]))
    relabel = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    out = best.transform(vec).withColumn("segment_id", F.try_element_at(relabel, F.col("prediction")))
    return out.select(*df.columns, F.col("segment_id").cast("int").alias("segment_id"))


def segment_profiles(spark: SparkSession, df: DataFrame, label: str, measures: list[str]) -> DataFrame:
    """Per segment: size, share, and per measure the mean and z against the whole table."""
    overall = df.agg(F.count(F.lit(1)).alias("rows"),
                     *[F.avg(col(m).cast("double")).alias(f"a{i}") for i, m in enumerate(measures)],
                     *[F.stddev_samp(col(m).cast("double")).alias(f"s{i}")
                       for i, m in enumerate(measures)]).collect()[0]
    per = (df.where(col(label).isNotNull()).groupBy(col(label).alias("segment"))
           .agg(F.count(F.lit(1)).alias("size"),
                *[F.avg(col(m).cast("double")).alias(f"m{i}") for i, m in enumerate(measures)])
           .collect())
    rows = []
    for r in sorted(per, key=lambda r: str(r["segment"])):
        zs = []
        for i, m in enumerate(measures):
            sd = overall[f"s{i}"]
            mean = r[f"m{i}"]
            z = 0.0 if not sd or mean is None else (mean - overall[f"a{i}"]) / sd
            zs.append((m, mean, z))
        tags = [("High " if z > 0 else "Low ") + m for m, _, z in zs if abs(z) > 0.5][:2]
        name = " + ".join(tags) if tags else f"Segment {r['segment']}"
        pct = 100.0 * r["size"] / overall["rows"] if overall["rows"] else 0.0
        for m, mean, z in zs:
            rows.append((str(r["segment"]), r["size"], pct, m, mean, z, name))
    return spark.createDataFrame(rows, "segment string, size bigint, pct double, measure string, "
                                       "mean double, z double, name string")
