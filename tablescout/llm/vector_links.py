"""Near-duplicate vectors: an exact similarity join in epsilon grid order."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.llm.components import connected_components
from tablescout.llm.text import cut

#: Principal dimensions that make up the grid.
AXES = 6
#: Vectors in a block, the unit that tasks exchange, and in the intervals that are multiplied out.
BLOCK, LEAF = 4096, 256
PACKED = "label string, dims int, block long, low array<double>, high array<double>, reps binary, copies binary, vectors binary"


def link_vectors(rows: DataFrame, min_cosine: float, id_col: str = "vec_id",
                 vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Count each vector's links and name its group.

    Vectors link if their labels and lengths are equal and their cosine is at least
    ``min_cosine``, in double precision.  A null label, a null, empty or zero vector, and one
    with a null or non-finite component link with nothing.  Returns one row per input row:
    the id, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id
    reachable, its own included) and ``kept`` (whether that is its own).  Rows without an id
    count as partners but name no group, and aren't kept; a group of only such rows has no name.

    Equal vectors form one class first, so a vector with millions of copies is compared once.
    """
    vectors = rows.select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = F.col("label").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0)
    classes = cut(vectors.where(usable).groupBy("label", "vector")
                  .agg(F.min("id").alias("name"), F.count("*").alias("copies"))
                  .withColumn("number", F.monotonically_increasing_id()))
    # Classes go by their smallest id; if one has none, all go by numbers and groups are named afterwards.
    named = classes.where("name is null").isEmpty()
    classes = classes.withColumn("rep", F.col("name" if named else "number"))
    found = cut(_compare(classes.drop("name", "number"), math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-9, min_cosine))
    links = found.groupBy("rep").agg(F.sum("linked").alias("linked"))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("anchor").alias("b")))
    members = classes.join(groups, F.col("rep") == F.col("node"), "left").withColumn("component", F.coalesce("component", "rep"))
    if named:
        members = members.withColumn("component_id", F.col("component"))
    else:
        members = members.join(members.groupBy("component").agg(F.min("name").alias("component_id")), "component")
    known = (members.join(links, "rep", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                     "component_id", F.lit(True).alias("usable")))
    component = F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("id"))
    return (vectors.join(known, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(False)).alias("kept")))


def principal_axes(classes: DataFrame, sample: int = 10_000) -> np.ndarray:
    """The leading principal directions of a sample of at most 10,000 vectors, by hash.

    Any directions give right results; good ones skip more.  Vectors of another length than
    most are placed by their first components instead.
    """
    some = classes.select("vector").orderBy(F.xxhash64("vector")).limit(sample).toPandas()["vector"]
    if some.empty:
        return np.zeros((0, 0))
    dims = int(some.map(len).mode().iloc[0])
    units = np.array([_unit(v) for v in some if len(v) == dims])
    return np.linalg.eigh(np.cov(units.T).reshape(dims, dims))[1][:, ::-1][:, :AXES]


def _unit(vector) -> np.ndarray:
    v = np.asarray(vector, float)
    v = v / np.abs(v).max()
    return v / np.sqrt(v @ v)


def _places(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on the grid's axes; they never lie further apart than the vectors do."""
    flat = units @ axes if units.shape[1] == axes.shape[0] else units[:, :AXES]
    return np.pad(flat, ((0, 0), (0, AXES - flat.shape[1])))


def _compare(classes: DataFrame, reach: float, min_cosine: float) -> DataFrame:
    """Rows ``(rep, linked, anchor)``: copies linked to a class and a smaller class it reaches."""
    axes = principal_axes(classes)

    def onto_grid(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [np.floor(_places(_unit(v)[None, :], axes)[0] / reach).astype(int).tolist() for v in batch["vector"]]
            yield batch.assign(dims=batch["vector"].map(len).astype("int32"), cell=cells)

    kind = classes.schema["vector"].dataType.simpleString()
    ordered = (classes.mapInPandas(onto_grid, f"label string, vector {kind}, rep long, copies long, dims int, cell array<int>")
               .repartitionByRange("label", "dims", "cell", "rep").sortWithinPartitions("label", "dims", "cell", "rep"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = pd.DataFrame(), 0
        for batch in (*batches, None):
            held = held if batch is None else pd.concat([held, batch])
            runs = [g for _, g in held.groupby(["label", "dims"], sort=False)] if len(held) else []
            held = runs.pop() if runs and batch is not None and len(runs[-1]) < BLOCK else pd.DataFrame()
            for run in runs:
                for start in range(0, len(run), BLOCK):
                    part = run.iloc[start:start + BLOCK]
                    units = np.array([_unit(v) for v in part["vector"]])
                    at = _places(units, axes)
                    yield pd.DataFrame([{
                        "label": part["label"].iloc[0], "dims": part["dims"].iloc[0],
                        "block": (TaskContext.get().partitionId() << 32) + n, "low": at.min(axis=0),
                        "high": at.max(axis=0), "reps": part["rep"].to_numpy(np.int64).tobytes(),
                        "copies": part["copies"].to_numpy(np.int64).tobytes(), "vectors": units.tobytes()}])
                    n += 1

    blocks = cut(ordered.mapInPandas(pack, PACKED))
    boxes = blocks.select("label", "dims", "block", "low", "high")
    one, other = (boxes.select("label", "dims", *(F.col(c).alias(f"{c}_{s}") for c in ("block", "low", "high"))) for s in "ab")
    gap = F.aggregate(
        F.arrays_zip("low_a", "high_a", "low_b", "high_b"), F.lit(0.0),
        lambda total, x: total + F.pow(F.greatest(x["low_a"] - x["high_b"], x["low_b"] - x["high_a"], F.lit(0.0)), 2))
    near = one.join(other, ["label", "dims"]).where((F.col("block_a") <= F.col("block_b")) & (gap <= reach * reach))
    pairs = near.select("block_a", "block_b")
    for s in "ab":
        pairs = pairs.join(blocks.select(*(F.col(c).alias(f"{c}_{s}") for c in ("block", "reps", "copies", "vectors"))), f"block_{s}")

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                same = pair.block_a == pair.block_b
                a = _Interval(pair.reps_a, pair.copies_a, pair.vectors_a, axes)
                b = a if same else _Interval(pair.reps_b, pair.copies_b, pair.vectors_b, axes)
                for found in join_intervals(a, 0, len(a.reps), b, 0, len(b.reps), reach, min_cosine):
                    yield pd.DataFrame(dict(zip(("rep", "linked", "anchor"), found)))

    return pairs.mapInPandas(join, "rep long, linked long, anchor long")


class _Interval:
    """The vectors of a block, in grid order."""

    def __init__(self, reps: bytes, copies: bytes, vectors: bytes, axes: np.ndarray):
        self.reps, self.copies = np.frombuffer(reps, np.int64), np.frombuffer(copies, np.int64)
        self.units = np.frombuffer(vectors).reshape(len(self.reps), -1)
        self.places = _places(self.units, axes)


def join_intervals(a: _Interval, a0: int, a1: int, b: _Interval, b0: int, b1: int,
                   reach: float, min_cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Join two intervals of the grid order by halving the longer one.

    Halves whose bounding boxes lie further apart than ``reach`` hold no link and are skipped.
    Short intervals are multiplied out; of their links only the counts and a path to the
    smallest class leave the task, so dense groups don't give all their pairs.
    """
    pa, pb = a.places[a0:a1], b.places[b0:b1]
    apart = np.maximum(0, np.maximum(pa.min(0) - pb.max(0), pb.min(0) - pa.max(0)))
    if apart @ apart > reach * reach:
        return
    if max(a1 - a0, b1 - b0) > LEAF:
        if a is b and a0 == b0:
            middle = (a0 + a1) // 2
            parts = [(a0, middle, a0, middle), (a0, middle, middle, a1), (middle, a1, middle, a1)]
        elif a1 - a0 >= b1 - b0:
            parts = [(a0, (a0 + a1) // 2, b0, b1), ((a0 + a1) // 2, a1, b0, b1)]
        else:
            parts = [(a0, a1, b0, (b0 + b1) // 2), (a0, a1, (b0 + b1) // 2, b1)]
        for s0, s1, t0, t1 in parts:
            yield from join_intervals(a, s0, s1, b, t0, t1, reach, min_cosine)
        return
    linked = a.units[a0:a1] @ b.units[b0:b1].T >= min_cosine
    same = a is b and a0 == b0
    if same:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return
    ra, rb = a.reps[a0:a1], b.reps[b0:b1]
    la, lb, none = ra, rb, np.iinfo(np.int64).max
    while True:
        to_b = np.minimum(lb, np.where(linked, la[:, None], none).min(axis=0))
        to_a = np.minimum(la, np.where(linked, to_b[None, :], none).min(axis=1))
        if (to_a == la).all() and (to_b == lb).all():
            break
        la, lb = to_a, to_b
    rows = linked.any(axis=1)
    yield ra[rows], (linked @ b.copies[b0:b1])[rows], la[rows]
    if not same:
        columns = linked.any(axis=0)
        yield rb[columns], (a.copies[a0:a1] @ linked)[columns], lb[columns]
