"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.llm.text import cut, without

#: Components are counted in steps of 1/256.  Beyond this many steps they count as this many, so
#: that squared distances stay exact.
STEPS, FARTHEST = 256, 1 << 24
#: Vectors that share a forest of trees, and points of a node that isn't divided any further.
CHUNK, LEAF = 2048, 8


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` holds whole components; all parts have equally many entries."""

    entries: np.ndarray

    def text(self) -> str:
        """All components in decimal, joined by commas, by part, entry and place."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def usable(vector: str, size: int | None = None) -> F.Column:
    """Whether a vector has only finite components and, if given, this many."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) == size if size else F.size(vector) > 0) & finite


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Components rounded down to whole steps."""
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS), -FARTHEST, FARTHEST).astype(np.int64)


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start up to before its end, one run after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def grow_trees(points: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree over the points of each part; ``points`` is (parts, vectors, components).

    A node covers its points within a radius.  Its children cover them within half of that: the
    node's own centre stays one, and each further centre is a point that no earlier one covers,
    so siblings lie apart.  Nodes of all parts are divided together, level by level.

    ``point`` lists the points in such an order that each node has a run of them.  The columns of
    ``nodes`` are the centre, the largest squared distance from it, the run's start and end, the
    first child and the one after the last (0 without any), and the sum of the node's points.
    """
    parts, n, size = points.shape
    flat = points.reshape(-1, size)
    node, center = np.repeat(np.arange(parts), n), np.arange(parts) * n
    far = np.square(flat - flat[center[node]]).sum(axis=1)
    levels, reach = [], np.sqrt(far.max(initial=0))
    while True:
        widest = np.zeros(len(center), np.int64)
        np.maximum.at(widest, node, far)
        divided = (np.bincount(node, minlength=len(center)) > LEAF) & (widest > 0)
        levels.append((node, center, widest, divided))
        if not divided.any():
            break
        reach /= 2
        child, centers, number = np.zeros(len(node), np.int64), {0: center}, 0
        left = np.flatnonzero(divided[node] & (far > reach * reach))
        while len(left):
            number += 1
            chosen = np.full(len(center), -1)
            chosen[node[left[::-1]]] = left[::-1]  # the first point of each node that is left
            centers[number] = chosen
            new = np.square(flat[left] - flat[chosen[node[left]]]).sum(axis=1)
            near = new <= reach * reach
            child[left[near]], far[left[near]] = number, new[near]
            left = left[~near]
        keys, node = np.unique(node * (number + 1) + child, return_inverse=True)
        center = np.stack([centers[i] for i in range(number + 1)])[keys % (number + 1), keys // (number + 1)]
    order = np.argsort(node, kind="stable")
    sums = np.concatenate([np.zeros((1, size), np.int64), np.cumsum(flat[order], axis=0)])
    nodes, kept, first = [], [np.ones(parts, bool)], 0
    for at, (node, center, widest, divided) in enumerate(levels):
        ends = np.cumsum(np.bincount(node, minlength=len(center)))
        starts = np.concatenate([[0], ends[:-1]])
        below = np.zeros((2, len(center)), np.int64)
        if at + 1 < len(levels):
            owner = node[levels[at + 1][1]]  # a child's centre is one of its parent's points
            below = first + len(center) + np.stack([np.searchsorted(owner, np.arange(len(center)), s) for s in ("left", "right")])
            kept.append(divided[owner])
        nodes.append(np.column_stack([center, widest, starts, ends, *np.where(divided, below, 0), sums[ends] - sums[starts]]))
        first += len(center)
    table, place = np.concatenate(nodes), np.concatenate([[0], np.cumsum(np.concatenate(kept))])
    table[:, 4:6] = place[table[:, 4:6]]
    table = table[np.concatenate(kept)]
    return {"points": flat[order].astype(np.int32), "point": order.astype(np.int32), "nodes": table}


def nearest(trees: dict[str, np.ndarray], books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, the lower number on ties, and each entry's sum and count.

    If the second nearest entry to a node's centre is farther than the nearest by more than the
    node's diameter, the triangle inequality gives all points below the same nearest entry, and
    the node's sum stands for them.  Other nodes hand on to their children, and the points of
    those without any are compared one by one.
    """
    parts, k, size = books.shape
    points, point, nodes = trees["points"].astype(np.int64), trees["point"], trees["nodes"]
    n = len(points) // parts
    codes, gathered = np.empty(len(points), np.int64), np.zeros((parts * k, size + 1), np.int64)
    places = np.empty(len(points), np.int64)
    places[point] = np.arange(len(points))
    at = np.arange(parts)
    while len(at):
        center, widest, start, end, child, last = nodes[at, :6].T
        part = center // n
        apart = np.square(points[places[center]][:, None] - books[part]).sum(axis=2)
        best = apart.argmin(axis=1)
        away = np.sqrt(apart)
        own = away[np.arange(len(at)), best]
        away[np.arange(len(at)), best] = np.inf
        sure = (widest == 0) | (away.min(axis=1) > (own + 2 * np.sqrt(widest)) * (1 + 1e-9) + 1e-9)
        codes[_runs(start[sure], end[sure])] = np.repeat(best[sure], (end - start)[sure])
        np.add.at(gathered, part[sure] * k + best[sure], np.column_stack([nodes[at[sure], 6:], (end - start)[sure]]))
        single = _runs(*(x[~sure & (last == 0)] for x in (start, end)))
        part = point[single] // n
        codes[single] = np.square(points[single][:, None] - books[part]).sum(axis=2).argmin(axis=1)
        np.add.at(gathered, part * k + codes[single], np.column_stack([points[single], np.ones(len(single), np.int64)]))
        at = _runs(*(x[~sure & (last > 0)] for x in (child, last)))
    found = np.empty(len(points), np.int64)
    found[point] = codes
    return found.reshape(parts, n), gathered


def _packed(arrays: dict[str, np.ndarray]) -> list[bytes]:
    return [arrays["points"].tobytes(), arrays["point"].tobytes(), arrays["nodes"].tobytes()]


def _unpacked(row: dict, size: int) -> dict[str, np.ndarray]:
    return {"points": np.frombuffer(row["points"], np.int32).reshape(-1, size), "point": np.frombuffer(row["point"], np.int32),
            "nodes": np.frombuffer(row["nodes"], np.int64).reshape(-1, 6 + size)}


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16,
             entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks | None]:
    """Replace every vector by a code of one byte for each of its equal, consecutive parts.

    Returns the table with ``code`` (binary) and ``error`` (squared distances to the entries, in
    whole steps, summed up) instead of the vector, and the codebooks.  These begin with the parts
    of the vectors of smallest id and are refined by Lloyd's method: each round moves an entry
    to the mean of the parts nearest to it, rounded down; an entry without any stays.

    Vectors that are null, empty or hold null or non-finite components are left out, and so are
    those of another length than the first one's.  Fewer vectors than ``entries`` make smaller
    codebooks; none at all give an empty table and no codebooks.  Repeated rows count as often as
    they occur.  Other columns stay, but for those named ``code`` or ``error``.

    Trees are grown once, over chunks of vectors where these lie, and serve all rounds; only sums
    for each entry leave the tasks.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a part's code is one byte, so there can be 1 to 256 entries")
    first = (vectors.where(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
             .orderBy(F.col("id").asc_nulls_last(), "v"))
    seeds = first.limit(entries).collect()
    kept = without(vectors, vector_col, "code", "error")
    names = kept.columns
    fields = [f"`{i}` {f.dataType.simpleString()}" for i, f in enumerate(kept.schema)]
    if not seeds:
        nothing = kept.limit(0)
        return nothing.withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}), None
    length = len(seeds[0]["v"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    size = length // parts
    if any(len(s["v"]) != length for s in seeds):
        seeds = first.where(F.size("v") == length).limit(entries).collect()
    books = whole_steps(np.array([s["v"] for s in seeds])).reshape(len(seeds), parts, size).swapaxes(0, 1)
    k = len(seeds)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                whole = whole_steps(part.column(0).flatten().to_numpy(zero_copy_only=False)).reshape(-1, parts, size)
                others = pa.RecordBatch.from_arrays([*part.columns[1:], pa.nulls(len(whole))], [*(str(i) for i in range(len(names))), "none"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, others.schema) as out:
                    out.write_batch(others)
                row = [sink.getvalue().to_pybytes(), *_packed(grow_trees(np.ascontiguousarray(whole.swapaxes(0, 1))))]
                yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], ["others", "points", "point", "nodes"])

    slim = vectors.where(usable(vector_col, length)).select(
        F.col(vector_col).alias("v"), *(F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(names)))
    trees = cut(slim.mapInArrow(grow, "others binary, points binary, point binary, nodes binary"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * k, size + 1), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                sums += nearest(_unpacked(row, size), books)[1]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(sums.ravel())], ["cell", "value"])

    for _ in range(rounds):
        found = trees.mapInArrow(gather, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).collect()
        sums = np.zeros(parts * k * (size + 1), np.int64)
        sums[[r["cell"] for r in found]] = [r["value"] for r in found]
        sums = sums.reshape(parts, k, size + 1)
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                forest = _unpacked(row, size)
                codes = nearest(forest, books)[0]
                points = np.empty((len(forest["points"]), size), np.int64)
                points[forest["point"]] = forest["points"]
                error = np.square(points.reshape(parts, -1, size) - books[np.arange(parts)[:, None], codes]).sum(axis=(0, 2))
                others = pa.ipc.open_stream(row["others"]).read_next_batch()
                code = pa.array([c.tobytes() for c in codes.T.astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([*others.columns[:-1], code, pa.array(error)],
                                                 [*(str(i) for i in range(len(names))), "code", "error"])

    coded = trees.mapInArrow(encode, ", ".join([*fields, "code binary", "error long"]))
    return coded.toDF(*names, "code", "error"), Codebooks(books)
