"""Join-key discovery and table integration.

Relationships are found for all table pairs at once: the values of every
candidate column are grouped once, each with the set of tables that hold it,
and equal sets are counted.  Repeats collapse before the shuffle, so no hot
key can blow up, whatever the skew of the underlying data.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescout.functions import rules
from tablescout.functions.exprs import col
from tablescout.operators.profile import LONG_TEXT, ColumnInfo
from tablescout.sources.tables import data_columns, union_all


#: Rows with one join key that are joined together; those of a more frequent key are dealt out to several tasks.
ROWS_TOGETHER = 100_000

#: Standard error of a count sketched with 2^16 registers, and the error allowed for an overlap.
SKETCH_ERROR, MOST_ERROR = 0.0041, 0.03


@dataclass
class Relationship:
    rank: int
    left_table: str
    right_table: str
    column_name: str
    overlap: int
    strength: float
    cardinality: str


def key_text(c, dt: T.DataType):
    """Values compare as text; whole doubles print as integers."""
    if isinstance(dt, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(
            c.cast("string"))
    return c.cast("string")


def cardinality(u_left: float, u_right: float) -> str:
    if u_left > rules.ONE_TO_ONE_UNIQUENESS and u_right > rules.ONE_TO_ONE_UNIQUENESS:
        return "one_to_one"
    if u_left > u_right:
        return "one_to_many"
    if u_right > u_left:
        return "many_to_one"
    return "many_to_many"


def candidate_pairs(tables: dict[str, DataFrame], infos: list[ColumnInfo]):
    """(left, right, column) for same-named id/categorical columns, pairs in table order."""
    names = list(tables)
    role = {(i.table_name, i.column_name): i.role for i in infos}
    ok = ("id", "categorical")
    out = []
    for a in range(len(names)):
        for b in range(a + 1, len(names)):
            la, rb = names[a], names[b]
            shared = sorted(set(data_columns(tables[la])) & set(data_columns(tables[rb])))
            for c in shared:
                if role.get((la, c)) in ok and role.get((rb, c)) in ok:
                    out.append((la, rb, c))
    return out


def overlaps(tables: dict[str, DataFrame], cols: set[tuple[str, str]],
             approx: bool = False) -> dict[tuple[str, str, str], int]:
    """Shared distinct non-null values for every (left, right, column) at once."""
    if not cols:
        return {}
    order = {n: i for i, n in enumerate(tables)}
    by_table: dict[str, list[str]] = {}
    for t, c in sorted(cols):
        by_table.setdefault(t, []).append(c)
    cells = union_all([tables[t].select(F.lit(order[t]).alias("t"), F.explode(F.array(*(
        F.struct(F.lit(c).alias("c"), key_text(col(c), tables[t].schema[c].dataType).alias("v")) for c in names))).alias("x"))
        for t, names in by_table.items()]).select("t", "x.*").where("v is not null")
    parts = cells.select("t", "c", F.when(F.length("v") > LONG_TEXT, F.concat(F.lit("long "), F.sha2("v", 256)))
                         .otherwise(F.col("v")).alias("v"))
    if approx:
        return _sketched_overlaps(tables, parts)
    holders = parts.groupBy("c", "v").agg(F.sort_array(F.collect_set("t")).alias("ts"))
    names, shared = list(tables), Counter()
    for r in holders.where(F.size("ts") > 1).groupBy("c", "ts").count().collect():
        for a, b in combinations(r["ts"], 2):
            shared[names[a], names[b], r["c"]] += r["count"]
    return dict(shared)


def _sketched_overlaps(tables, values):
    """Overlap from HyperLogLog unions: |A and B| = |A| + |B| - |A or B|.

    Sketches are merged map-side, so no value is shuffled.  A small overlap of large columns
    drowns in their errors; where that can exceed the error allowed, values are compared.
    """
    sk = values.groupBy("t", "c").agg(F.hll_sketch_agg(F.col("v"), F.lit(16)).alias("s"))
    left = sk.select(F.col("t").alias("lt"), "c", F.col("s").alias("ls"))
    right = sk.select(F.col("t").alias("rt"), "c", F.col("s").alias("rs"))
    both = left.join(right, "c").where(F.col("lt") < F.col("rt")).select(
        "lt", "rt", "c", F.hll_sketch_estimate(F.hll_union("ls", "rs")).alias("either"),
        (F.hll_sketch_estimate("ls") + F.hll_sketch_estimate("rs")).alias("sum")).collect()
    names = list(tables)
    found = {(names[r["lt"]], names[r["rt"]], r["c"]): max(r["sum"] - r["either"], 0) for r in both}
    unsure = {(names[r["lt"]], names[r["rt"]], r["c"]) for r in both
              if SKETCH_ERROR * (r["sum"] + r["either"]) > MOST_ERROR * (r["sum"] - r["either"])}
    exact = overlaps(tables, {(t, c) for a, b, c in unsure for t in (a, b)})
    return found | {pair: exact.get(pair, 0) for pair in unsure}


def infer_relationships(tables: dict[str, DataFrame], infos: list[ColumnInfo],
                        approx: bool = False) -> list[Relationship]:
    """Join keys with strength >= 0.3, ranked by rounded strength, then pair order, then name."""
    pairs = candidate_pairs(tables, infos)
    by_key = {(i.table_name, i.column_name): i for i in infos}
    ov = overlaps(tables, {(t, c) for a, b, c in pairs for t in (a, b)}, approx)
    found = []
    for idx, (a, b, c) in enumerate(pairs):
        n = ov.get((a, b, c), 0)
        if n <= 0:
            continue
        la, rb = by_key[(a, c)], by_key[(b, c)]
        strength = n / max(min(la.distinct, rb.distinct), 1)
        if strength < rules.MIN_RELATIONSHIP_STRENGTH:
            continue
        ul = la.distinct / la.rows if la.rows else 0.0
        ur = rb.distinct / rb.rows if rb.rows else 0.0
        found.append((idx, Relationship(0, a, b, c, n, round(strength, 2), cardinality(ul, ur))))
    found.sort(key=lambda x: (-x[1].strength, x[0]))
    out = []
    for rank, (_, r) in enumerate(found, start=1):
        r.rank = rank
        out.append(r)
    return out


def join_effects(tables: dict[str, DataFrame], rels: list[Relationship]) -> DataFrame:
    """What joining along each relationship would do: unmatched rows, multiplied rows, the worst value.

    Rows of both sides are counted by value in one aggregation over all relationships, so the
    tables are never joined and a frequent value costs no more than a rare one.  Values match as
    text; null matches nothing.
    """
    spark = next(iter(tables.values())).sparkSession
    schema = ("left_table string, right_table string, column_name string, left_rows long, left_nulls long, left_unmatched long, "
              "right_rows long, right_nulls long, right_unmatched long, joined_rows long, growth double, top_value string, top_pairs long")
    if not rels:
        return spark.createDataFrame([], schema)
    cells = None
    for i, r in enumerate(rels):
        for side, name in enumerate((r.left_table, r.right_table)):
            value = key_text(col(r.column_name), tables[name].schema[r.column_name].dataType)
            part = tables[name].select(F.lit(i).alias("rel"), value.alias("v"), F.lit(1 - side).alias("l"), F.lit(side).alias("r"))
            cells = part if cells is None else cells.union(part)
    values = cells.groupBy("rel", "v").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    null, pairs = F.col("v").isNull(), F.when(F.col("v").isNotNull(), F.col("l") * F.col("r")).otherwise(0)

    def side_counts(name: str, own: str, other: str):
        return [F.sum(own).alias(f"{name}_rows"), F.sum(F.when(null, F.col(own)).otherwise(0)).alias(f"{name}_nulls"),
                F.sum(F.when(~null & (F.col(other) == 0), F.col(own)).otherwise(0)).alias(f"{name}_unmatched")]

    found = values.groupBy("rel").agg(
        *side_counts("left", "l", "r"), *side_counts("right", "r", "l"), F.sum(pairs).alias("joined_rows"),
        F.min_by("v", F.when(pairs > 0, F.struct(-pairs, "v"))).alias("top_value"), F.max(pairs).alias("top_pairs"))
    names = spark.createDataFrame([(i, r.left_table, r.right_table, r.column_name) for i, r in enumerate(rels)],
                                  "rel int, left_table string, right_table string, column_name string")
    growth = F.try_divide(F.col("joined_rows") + F.col("left_nulls") + F.col("left_unmatched"), F.col("left_rows"))
    return names.join(found, "rel").withColumn("growth", growth).select(*(c.split()[0] for c in schema.split(", ")))


def linked_groups(names: list[str], rels: list[Relationship]) -> dict[str, int]:
    """Number, from 1 by their first tables, of the group that relationships chain each table to."""
    group = {n: i for i, n in enumerate(names)}
    for r in rels:
        low, high = sorted((group[r.left_table], group[r.right_table]))
        group = {n: low if g == high else g for n, g in group.items()}
    order = sorted(set(group.values()))
    return {n: order.index(g) + 1 for n, g in group.items()}


def relationships_frame(spark: SparkSession, rels: list[Relationship]) -> DataFrame:
    return spark.createDataFrame(
        [(r.rank, r.left_table, r.right_table, r.column_name, r.overlap, r.strength, r.cardinality)
         for r in rels],
        "rank int, left_table string, right_table string, column_name string, overlap bigint, "
        "strength double, cardinality string")


def _dealt_out(left: DataFrame, right: DataFrame, own, theirs) -> tuple[DataFrame, DataFrame] | None:
    """Both sides of a join with numbers that part the left rows of each frequent key; none without such keys.

    The right rows of such a key are repeated for each number, so that every left row meets all of them once.
    """
    counts = left.groupBy(own.alias("__value")).agg(F.ceil(F.count("*") / ROWS_TOGETHER).cast("int").alias("__pieces"))
    found = counts.where("__pieces > 1").collect()
    if not found:
        return None
    frequent = F.broadcast(left.sparkSession.createDataFrame(found, counts.schema))
    piece = F.when(F.col("__pieces").isNotNull(), F.pmod(F.xxhash64(*map(col, left.columns)), "__pieces").cast("int")).otherwise(0)
    pieces = F.explode(F.sequence(F.lit(0), F.coalesce("__pieces", F.lit(1)) - 1))
    return (left.join(frequent, own.eqNullSafe(F.col("__value")), "left").select(*map(col, left.columns), piece.alias("__lpiece")),
            right.join(frequent, theirs.eqNullSafe(F.col("__value")), "left").select(*map(col, right.columns), pieces.alias("__rpiece")))


def lookup_join(left: DataFrame, right: DataFrame, key: str, right_name: str,
                null_safe: bool = False, left_key: str | None = None, few_rows: bool = False) -> DataFrame:
    """Left equi-join on one key; clashing right columns are prefixed with the right table's name.

    ``left_key`` names the key on the left where it differs.

    Repeated right keys multiply left rows; a null key matches nothing unless
    ``null_safe``.  The left keys are counted first, so that the rows of a very
    frequent one are joined by several tasks; ``few_rows`` tells that there are
    too few rows for that.
    """
    left_cols = set(data_columns(left))
    right_cols = [c for c in data_columns(right) if c != key]
    renamed = {c: (f"{right_name}_{c}" if c in left_cols else c) for c in right_cols}
    r = right.select(col(key).alias("__rkey"), *[col(c).alias(renamed[c]) for c in right_cols])
    own = col(left_key or key)
    out_cols = [col(c) for c in left.columns if c != rules.ORDER_COL] + \
               [F.col(f"`{renamed[c]}`") for c in right_cols]
    if rules.ORDER_COL in left.columns:
        out_cols.append(col(rules.ORDER_COL))
    cond = own.eqNullSafe(F.col("__rkey")) if null_safe else own == F.col("__rkey")
    dealt = None if few_rows else _dealt_out(left, r, own, F.col("__rkey"))
    if dealt:
        left, r = dealt
        cond &= F.col("__lpiece") == F.col("__rpiece")
    return left.join(r, cond, "left").select(*out_cols)


@dataclass
class JoinStep:
    step: int
    base_table: str
    added_table: str
    column_name: str
    action: str
    rows_after: int


def integrate_tables(tables: dict[str, DataFrame], infos: list[ColumnInfo],
                     rels: list[Relationship], primary: str,
                     allow_fanout: bool = False) -> tuple[DataFrame, list[JoinStep]]:
    """Join related tables onto the primary one, strongest relationships first.

    Passes repeat until no table is added.  An incoming table whose key
    repeats would multiply rows, so that edge is logged as skipped unless
    ``allow_fanout``.  ``names`` knows under which name each table's columns
    went into the joined frame, as a later join may need one that was prefixed.
    """
    by_key = {(i.table_name, i.column_name): i for i in infos}
    joined = {primary}
    frame = tables[primary]
    names = {(primary, c): c for c in data_columns(frame)}
    rows = frame.count()
    log: list[JoinStep] = []
    seen: set[int] = set()
    added = True
    while added:
        added = False
        for idx, r in enumerate(rels):
            if idx in seen:
                continue
            ends = (r.left_table in joined, r.right_table in joined)
            if ends[0] == ends[1]:
                continue
            base, incoming = (r.left_table, r.right_table) if ends[0] else (r.right_table, r.left_table)
            info = by_key[(incoming, r.column_name)]
            seen.add(idx)
            if info.distinct == info.non_null or allow_fanout:
                key = names[base, r.column_name]
                taken = set(data_columns(frame))
                names |= {(incoming, c): f"{incoming}_{c}" if c in taken else c
                          for c in data_columns(tables[incoming])} | {(incoming, r.column_name): key}
                frame = lookup_join(frame, tables[incoming], r.column_name, incoming, left_key=key,
                                    few_rows=rows <= ROWS_TOGETHER)
                joined.add(incoming)
                if info.distinct != info.non_null:  # a unique key keeps the number of rows
                    rows = frame.count()
                log.append(JoinStep(len(log) + 1, base, incoming, r.column_name, "joined", rows))
                added = True
            else:
                log.append(JoinStep(len(log) + 1, base, incoming, r.column_name, "skipped_fanout",
                                    rows))
    return frame, log


def join_log_frame(spark: SparkSession, log: list[JoinStep]) -> DataFrame:
    return spark.createDataFrame(
        [(s.step, s.base_table, s.added_table, s.column_name, s.action, s.rows_after) for s in log],
        "step int, base_table string, added_table string, column_name string, action string, "
        "rows_after bigint")
