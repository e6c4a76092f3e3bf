import numpy as np
import pytest

from tablescout.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, Code string"


def by_hand(rows, parts, entries, rounds):
    """The same codes by comparing every part with every entry."""
    kept = sorted((r[0], r[1]) for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1]))
    whole = np.floor(np.array([v for _, v in kept], np.float32).astype(float) * 256).astype(int)
    cells = whole.reshape(len(kept), parts, -1)
    books = cells[:entries].copy()
    for left in range(rounds, -1, -1):
        apart = ((cells[:, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=1)
        for p in range(parts) if left else ():
            for e in range(len(books)):
                if (own := cells[codes[:, p] == e, p]).size:
                    books[e, p] = own.sum(axis=0) // len(own)
    return {i: (bytes(c.tolist()), int(e)) for (i, _), c, e in zip(kept, codes, apart.min(axis=1).sum(axis=1))}, books.swapaxes(0, 1)


def test_codes_equal_those_of_comparing_all_with_all(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(700, 8)) * rng.choice([0.01, 0.2, 3], size=(700, 1))
    vectors[100:300] = vectors[7]  # many copies
    rows = [(i, [float(np.float32(x)) for x in v], None, "x") for i, v in enumerate(vectors.tolist())]
    rows += [(-1, None, 1, "x"), (-2, [None] + [0.5] * 7, 1, "x"), (-3, [float("nan")] * 8, 1, "x"),
             (-4, [float("inf")] * 8, 1, "x"), (-5, [], 1, "x")]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=20)
    assert coded.columns == ["vec_id", "label", "code", "error"]
    want, entries = by_hand(rows, 4, 20, 2)
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == want
    assert books.text() == ",".join(map(str, entries.ravel()))


def test_few_vectors_other_lengths_and_none(spark):
    rows = [(1, [0.5, 0.25], 1, "a"), (1, [0.5, 0.25], 1, "a"), (2, [0.1], 1, "b"), (None, [9e30, -9e30], None, "c")]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert sorted((r["vec_id"] or 0, r["error"]) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0)]
    assert books.entries.tolist() == [[[128], [128], [1 << 24]], [[64], [64], [-(1 << 24)]]]
    nothing, books = vector_codes.compress(spark.createDataFrame(rows[:0], SCHEMA))
    assert nothing.count() == 0 and books is None
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=16)
