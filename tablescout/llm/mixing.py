"""Mixing text sources to target weights, in shuffled output shards of equal size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.llm.text import cut, word_count

#: Blocks of a source that an output shard gets on average; more make shards more alike.
BLOCKS_PER_SHARD = 16


def targets(sizes: Sequence[float], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all words, dealt out by weight.

    A source gives at most ``most`` times its size; what it can't give is dealt out again
    among the others by their weights, until nobody is above.
    """
    caps, found = [most * s for s in sizes], [0.0] * len(sizes)
    left, rest = share * sum(sizes), set(range(len(sizes)))
    while rest:
        per_weight = left / sum(weights[i] for i in rest)
        full = {i for i in rest if per_weight * weights[i] >= caps[i]}
        for i in full or rest:
            found[i] = caps[i] if full else per_weight * weights[i]
        if not full:
            break
        left -= sum(caps[i] for i in full)
        rest -= full
    return found


def split_quotas(quotas: np.ndarray, rooms: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Deal blocks of several sources to shards with exact rooms: one row of counts per shard.

    The shards are halved again and again.  At each step a draw without replacement, the
    multivariate hypergeometric distribution, says how many blocks of each source go left.
    """
    if len(rooms) == 1:
        return quotas[None, :]
    half = len(rooms) // 2
    left = rng.multivariate_hypergeometric(quotas, int(rooms[:half].sum()), method="marginals")
    return np.concatenate([split_quotas(left, rooms[:half], rng), split_quotas(quotas - left, rooms[half:], rng)])


@dataclass(frozen=True)
class Mix:
    """Which rows a mix takes, and where to.

    ``sources``: a row for each source with ``source``, ``source_size``, ``target``, the number
    of its ``blocks``, how often all its rows are taken (``whole``), and up to which place in
    its random order once more (``until``).  ``draws``: the output shard of each drawn block.
    """

    sources: DataFrame
    draws: DataFrame
    shards: int


def random_place(seed: int, *columns: str) -> Column:
    """A row's place in a random order, from 0 to below 1; equal rows share a place."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def plan_mix(sized: DataFrame, weights: Sequence[float], share: float, most: float,
             shard_words: int, seed: int) -> Mix:
    """Plan a mix of rows with ``source``, ``size`` and ``place``.

    Sources in code-point order, null last, take ``weights`` in turn, from the start again
    when they run out.  Each source's random order is cut into blocks of about equal size.
    The driver holds a row per source and one per block: sixteen for each output shard.
    """
    spark = sized.sparkSession
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [int(r["n"]) for r in rows]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(rows))], share, most)
    shards = max(1, math.ceil(sum(wanted) / shard_words))
    block_words = max(1.0, sum(wanted) / shards / BLOCKS_PER_SHARD)
    table = pd.DataFrame({
        "source": pd.Series([r["source"] for r in rows], dtype=object), "source_size": sizes, "target": wanted,
        "blocks": [max(1, round(n / block_words)) for n in sizes],
        "whole": [int(t // n) if n else 0 for t, n in zip(wanted, sizes)]})
    table["rest"] = [t - w * n for t, w, n in zip(wanted, table["whole"], sizes)]
    schema = "source string, source_size long, target double, blocks long, whole long, rest double"
    known = spark.createDataFrame(table, schema) if len(table) else spark.createDataFrame([], schema)
    placed = with_source(sized, known).withColumn("block", F.floor(F.col("place") * F.col("blocks")))

    sums = placed.groupBy("source", "block").agg(F.sum("size").alias("n")).toPandas()
    index = {s: i for i, s in enumerate(table["source"])}
    filled = [np.zeros(b) for b in table["blocks"]]
    for s, b, n in sums.itertuples(index=False):
        filled[index[s]][b] = n
    ends = [np.cumsum(f) for f in filled]
    table["last"] = [int(min(np.searchsorted(e, r, "right"), len(e) - 1)) for e, r in zip(ends, table["rest"])]
    table["room"] = [r - (e[b] - f[b]) for r, e, f, b in zip(table["rest"], ends, filled, table["last"])]

    # In the block where a source's rest ends, take rows while their middle lies within it.
    edge_schema = "source string, block long, room double"
    edges = table[["source", "last", "room"]]
    edges = spark.createDataFrame(edges, edge_schema) if len(table) else spark.createDataFrame([], edge_schema)
    inside = (placed.alias("p").join(edges.alias("e"), F.col("p.source").eqNullSafe(F.col("e.source"))
                                     & (F.col("p.block") == F.col("e.block")))
              .groupBy("p.source", "place").agg(F.sum("size").alias("size"), F.first("room").alias("room")))
    running = F.expr("sum(size) over (partition by source order by place)")
    until = {r["source"]: r["until"] for r in
             inside.withColumn("end", running).where("end - size / 2 <= room")
             .groupBy("source").agg(F.max("place").alias("until")).collect()}
    table["until"] = [until.get(s, b / n - 1e-15) for s, b, n in zip(table["source"], table["last"], table["blocks"])]

    drawn = np.array([w * n + b + 1 for w, n, b in zip(table["whole"], table["blocks"], table["last"])], np.int64)
    rooms = np.full(shards, drawn.sum() // shards) + (np.arange(shards) < drawn.sum() % shards)
    dealt = split_quotas(drawn, rooms, np.random.default_rng(seed)) if len(table) else np.zeros((1, 0), int)
    to = [np.repeat(np.arange(shards), dealt[:, i]) for i in range(len(table))]
    draws = pd.DataFrame({"source": np.repeat(table["source"].to_numpy(object), drawn),
                          "draw": np.concatenate([np.arange(0), *map(np.arange, drawn)]),
                          "shard": np.concatenate([np.arange(0), *to])})
    draw_schema, schema = "source string, draw long, shard int", schema.replace("rest double", "until double")
    kept = table[["source", "source_size", "target", "blocks", "whole", "until"]]
    return Mix(spark.createDataFrame(kept, schema) if len(table) else spark.createDataFrame([], schema),
               spark.createDataFrame(draws, draw_schema) if len(draws) else spark.createDataFrame([], draw_schema),
               shards)


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join what is known of each source; a null source is a source too."""
    known = sources.withColumnRenamed("source", "__source")
    return rows.join(known, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def sized_rows(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                       word_count(F.col(text_col)).alias("size"), random_place(seed, id_col, text_col).alias("place"))


def mix_report(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
               shard_words: int = 20_000_000, seed: int = 11, id_col: str = "doc_id",
               text_col: str = "text", source_col: str = "source") -> DataFrame:
    """What the mixed rows hold of every row: id, size, source_size, target and the words taken.

    ``first_row`` says where a row's first copy stands in the mix: the partition from bit 33 on,
    below it the place in the partition; null if the mix holds no copy.
    """
    sized = cut(sized_rows(docs, seed, id_col, text_col, source_col))
    plan = plan_mix(sized, weights, share, most, shard_words, seed)
    mixed = deal(docs.select(id_col, text_col, source_col), plan, seed, id_col, text_col, source_col)
    found = (sized_rows(mixed, seed, id_col, text_col, source_col).withColumn("at", F.monotonically_increasing_id())
             .groupBy("id", "source", "place").agg(F.sum("size").alias("words"), F.min("at").alias("first_row")))
    # Rows equal in id, source and text share what the mix holds of them.
    rows = sized.groupBy("id", "source", "place", "size").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in ("id", "source", "place")]
    each = (rows.alias("r").join(found.alias("f"), same, "left")
            .select("r.*", "words", "first_row", F.explode(F.sequence(F.lit(1), F.col("copies")))))
    return with_source(each, plan.sources).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.coalesce(F.expr("words div copies"), F.lit(0)).cast("long").alias("taken"), "first_row")


def mix(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: float = 2.0,
        shard_words: int = 20_000_000, seed: int = 11, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source", slices: int = 8) -> DataFrame:
    """The mixed rows, with the columns of ``docs``: ``slices`` shuffled partitions per output shard.

    Rows fall into a shard's slices at random, so each slice has the shard's mix and what
    follows can work on them side by side.
    A row taken twice comes twice.  Rows are whole, and rows equal in id and text go together, so
    a source misses its target by half of such a group at most.  Reruns on the same rows give the same mix.  Rows without words go along
    with their place in the order; an empty table gives an empty mix.
    """
    sized = cut(sized_rows(docs, seed, id_col, text_col, source_col))
    plan = plan_mix(sized, weights, share, most, shard_words, seed)
    return deal(docs, plan, seed, id_col, text_col, source_col, slices)


def deal(docs: DataFrame, plan: Mix, seed: int, id_col: str, text_col: str, source_col: str,
         slices: int = 8) -> DataFrame:
    """The rows that a plan takes, dealt to its output shards and shuffled there."""
    known = plan.sources.select("source", "blocks", "whole", "until").withColumnsRenamed(
        {c: f"__{c}" for c in ("source", "blocks", "whole", "until")})
    draws = plan.draws.withColumnsRenamed({"source": "__from", "draw": "__draw", "shard": "__shard"})
    source = F.col(source_col).cast("string")
    place = random_place(seed, id_col, text_col)
    taken = F.col("__whole") + (place <= F.col("__until")).cast("long")
    copies = F.when(taken > 0, F.sequence(F.lit(0).cast("long"), taken - 1))
    return (docs.join(known, source.eqNullSafe(F.col("__source")))
            .withColumn("__copy", F.explode(copies))
            .withColumn("__at", F.col("__copy") * F.col("__blocks") + F.floor(place * F.col("__blocks")))
            .join(draws, F.col("__source").eqNullSafe(F.col("__from")) & (F.col("__at") == F.col("__draw")))
            .withColumn("__order", F.xxhash64(F.lit(seed + 1), place, "__copy"))
            .repartitionById(plan.shards * slices, (F.col("__shard") * slices + F.pmod("__order", F.lit(slices))).cast("int"))
            .sortWithinPartitions("__order")
            .select(*docs.columns))
