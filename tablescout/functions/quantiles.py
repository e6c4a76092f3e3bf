"""Exact quantiles and modes without gathering a column in one task.

A sketch with a guaranteed rank error brackets each wanted quantile.  Then one
aggregation counts the values below the bracket and lists the few inside it,
which is all that the exact rank needs.  Both passes combine on the map side,
so a column or a group that holds most of the rows is spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescout.functions.exprs import col

#: The sketch's rank error is one in this many rows; brackets reach ten times as far.
ACCURACY = 10_000
#: Up to this many values, all count as inside the bracket.
SMALL = 5_000


def grouped_quantiles(cells: DataFrame, probs: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``x`` for each value of ``g``.

    Returns ``(g, n, q)`` with ``q`` an array in the order of ``probs``.  Null values don't
    count; a null group is a group.
    """
    cells = cells.where(F.col("x").isNotNull())
    reach = 10 / ACCURACY
    ends = [min(1.0, max(0.0, p + side)) for p in probs for side in (-reach, reach)]
    sketch = cells.groupBy("g").agg(F.count("*").alias("n"), F.percentile_approx("x", F.array(*map(F.lit, ends)), ACCURACY).alias("e"))
    at = [(F.col("n") - 1) * F.lit(p) for p in probs]
    wanted = F.array(*(F.struct(
        F.lit(i).alias("i"), F.floor(a).alias("low"), F.ceil(a).alias("high"), (a - F.floor(a)).alias("part"),
        F.when(F.col("n") > SMALL, F.col("e")[2 * i]).alias("start"),
        F.when(F.col("n") > SMALL, F.col("e")[2 * i + 1]).alias("end")) for i, a in enumerate(at)))
    brackets = sketch.select(F.col("g").alias("of"), "n", F.explode(wanted).alias("w")).select("of", "n", "w.*")

    # Values below a bracket share the null key, so they travel as one count.
    inside = F.when(F.col("start").isNull() | (F.col("x") >= F.col("start")), F.col("x"))
    counts = (cells.join(brackets, F.col("g").eqNullSafe(F.col("of")))
              .where(F.col("end").isNull() | (F.col("x") <= F.col("end")))
              .groupBy("g", "n", "i", "low", "high", "part", inside.alias("x")).agg(F.count("*").alias("k")))
    upto = F.sum("k").over(Window.partitionBy("g", "i").orderBy(F.col("x").asc_nulls_first()))
    ranked = counts.withColumn("upto", upto)
    pick = {r: F.min(F.when(F.col("upto") > F.col(r), F.col("x"))) for r in ("low", "high")}
    value = pick["low"] + F.first("part") * (pick["high"] - pick["low"])
    found = ranked.groupBy("g", "n", "i").agg(value.alias("v"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("i", "v"))), lambda s: s["v"])
    return found.groupBy("g", "n").agg(in_order.alias("q"))


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, tuple]:
    """Exact quantiles of several numeric columns; nulls for a column without values.

    The brackets of a few columns are known before the second pass, so that only the values inside
    them leave their task and no column's values are gathered.
    """
    if not columns:
        return {}
    x = {i: col(c).cast("double") for i, c in enumerate(columns)}
    reach = 10 / ACCURACY
    ends = F.array(*(F.lit(min(1.0, max(0.0, p + side))) for p in probs for side in (-reach, reach)))
    cells = df.select(F.explode(F.array(*(F.struct(F.lit(i).alias("g"), v.alias("x")) for i, v in x.items()))).alias("c")).select("c.*")
    sketches = cells.where("x is not null").groupBy("g").agg(F.count("*").alias("n"), F.percentile_approx("x", ends, ACCURACY).alias("e")).collect()
    brackets = [(r["g"], k, (r["n"] - 1) * p, *(r["e"][2 * k:2 * k + 2] if r["n"] > SMALL else (None, None)))
                for r in sketches for k, p in enumerate(probs)]
    if not brackets:
        return {c: (None,) * len(probs) for c in columns}

    below = df.agg(*(F.count_if(F.lit(False) if start is None else x[g] < start).alias(f"b{b}")
                     for b, (g, _, _, start, _) in enumerate(brackets))).first()
    within = [x[g].isNotNull() if start is None else x[g].between(start, end) for g, _, _, start, end in brackets]
    inside = F.explode(F.array(*(F.when(w, F.struct(F.lit(b).alias("b"), x[brackets[b][0]].alias("x"))) for b, w in enumerate(within))))
    counts = (df.where(reduce(or_, within)).select(inside.alias("c")).where("c is not null").select("c.*")
              .groupBy("b", "x").agg(F.count("*").alias("k")))
    ranked = counts.withColumn("upto", F.sum("k").over(Window.partitionBy("b").orderBy("x")))
    rank = {name: F.array(*(F.lit(float(edge(at) - below[f"b{b}"])) for b, (_, _, at, _, _) in enumerate(brackets)))[F.col("b")]
            for name, edge in (("low", math.floor), ("high", math.ceil))}
    found = {r["b"]: r for r in ranked.groupBy("b").agg(
        *(F.min(F.when(F.col("upto") > r, F.col("x"))).alias(name) for name, r in rank.items())).collect()}
    values = {(g, k): found[b]["low"] + (at - math.floor(at)) * (found[b]["high"] - found[b]["low"])
              for b, (g, k, at, _, _) in enumerate(brackets)}
    return {c: tuple(values.get((i, k)) for k in range(len(probs))) for i, c in enumerate(columns)}


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """The most frequent value of several columns as text, the smallest on ties."""
    if not columns:
        return {}
    cells = df.select(F.explode(F.array(*(
        F.struct(F.lit(i).alias("g"), col(c).cast("string").alias("x")) for i, c in enumerate(columns)))).alias("c")).select("c.*")
    counts = cells.where("x is not null").groupBy("g", "x").count()
    best = {r["g"]: r["x"] for r in counts.groupBy("g").agg(F.min_by("x", F.struct(-F.col("count"), "x")).alias("x")).collect()}
    return {c: best.get(i) for i, c in enumerate(columns)}
