"""A quality classifier for graded ratings: one hashed-text score, ordered thresholds."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.llm.text import without

CELLS = 1 << 20
#: Lengths of the beginnings that stand for a word's stem, in characters.
STEMS = (3, 5)
#: A stem also counts as frequent if it begins at least one in so many words, for each of these.
ONE_IN = (200, 100, 50)


def features(text: str | None) -> np.ndarray:
    """The cells of a fixed table that a text touches: its words, their stems, its shape.

    Words are lower-cased and lose sentence punctuation.  Their beginnings stand for stems,
    which recur with endings never seen before; a stem touches further cells the more often it
    occurs per word, as some are telling only when frequent.  The shape is the share of
    symbols, capitals and repeated words in ten steps each, which unseen words can't tell.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.translate(None, b".,;:!?()\"'").lower().split()
    distinct = Counter(words)
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    capitals, letters = seen[65:91].sum(), seen[65:91].sum() + seen[97:123].sum()
    symbols = seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum()
    shape = {"symbols": 4 * symbols / max(1, len(data)), "capitals": capitals / max(1, letters),
             "repeats": 1 - len(distinct) / max(1, len(words))}
    stems: dict[str, int] = {}
    for word, n in zip(b" ".join(distinct).decode().split(" "), distinct.values()):
        for stem in (word[:k] for k in STEMS if len(word) >= k):
            stems[stem] = stems.get(stem, 0) + n
    touched = {*distinct, *(f"{stem}\0".encode() for stem in stems)}
    for one_in in ONE_IN:
        touched.update(f"{stem}\0{one_in}".encode() for stem, n in stems.items() if n * one_in >= len(words))
    touched.update(f"\0{k} {min(9, int(10 * v))}".encode() for k, v in shape.items())
    return np.unique(np.fromiter(map(zlib.crc32, touched), np.int64, len(touched)) % CELLS)


@dataclass(frozen=True)
class GradeModel:
    """``weights`` of the feature cells and ``cuts`` between neighbouring grades, ascending."""

    weights: np.ndarray
    cuts: np.ndarray

    def above(self, cells: np.ndarray) -> np.ndarray:
        """Probability that a text with these features has a grade above each cut."""
        return _sigmoid(self.weights[cells].sum() - self.cuts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_cells(rows: list[np.ndarray], grades: np.ndarray, n_grades: int,
                  min_chi2: float = 30.0, min_texts: int = 5) -> np.ndarray:
    """Which cells occur unevenly over the grades, by a chi-squared test of presence."""
    texts = np.bincount(grades, minlength=n_grades).astype(float)
    there = np.zeros((n_grades, CELLS), np.int32)
    for cells, g in zip(rows, grades):
        there[g, cells] += 1  # a text's cells are distinct
    total = there.sum(axis=0)
    chi2 = np.zeros(CELLS)
    for n, found in zip(texts, there):
        expected = n / max(1, len(rows)) * total
        gap = (found - expected) ** 2
        chi2 += gap / np.maximum(expected, 1e-9) + gap / np.maximum(n - expected, 1e-9)
    return (total >= min_texts) & (chi2 > min_chi2)


def train(rows: list[np.ndarray], grades: np.ndarray, n_grades: int,
          epochs: int = 60, rate: float = 0.1, seed: int = 7) -> GradeModel:
    """Fit the cumulative-link model P(grade > k) = sigmoid(score - cut k) by AdaGrad.

    Only cells that tell grades apart get a weight, so words of single texts aren't learnt.
    Without any row, every text gets the highest grade.
    """
    if not rows:
        return GradeModel(np.zeros(CELLS, np.float32), np.full(n_grades - 1, -30.0))
    telling = telling_cells(rows, grades, n_grades)
    rows = [cells[telling[cells]] for cells in rows]
    share = (np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] + 1) / (len(rows) + n_grades)
    cuts, cut_power = np.log(share / (1 - share)), np.full(n_grades - 1, 1e-2)
    weights, power = np.zeros(CELLS), np.full(CELLS, 1e-2)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            cells, g = rows[i], grades[i]
            below = _sigmoid(cuts - weights[cells].sum())
            upper, lower = below[g] if g < n_grades - 1 else 1.0, below[g - 1] if g else 0.0
            step, mass = upper + lower - 1, max(upper - lower, 1e-9)
            power[cells] += step * step
            weights[cells] += rate * step / np.sqrt(power[cells])
            for k, pull in ((g, upper * (1 - upper)), (g - 1, -lower * (1 - lower))):
                if 0 <= k < n_grades - 1:
                    cut_power[k] += (pull / mass) ** 2
                    cuts[k] += rate * pull / mass / np.sqrt(cut_power[k])
            cuts.sort()
    return GradeModel(weights.astype(np.float32), cuts)


def fit_grades(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id",
               text_col: str = "text", max_texts: int = 20_000) -> GradeModel:
    """Train on at most ``max_texts`` rated texts, picked by the hash of their id.

    ``ratings`` has ``id_col`` and ``grade`` from 0 (worst) to ``n_grades`` - 1; rows with a
    null are left out.  The bound holds for fitting alone: 20,000 texts of a few kilobytes
    train in well under a minute, and their features (about 4 kB each) fit the driver.
    """
    rated = (ratings.select(id_col, F.col("grade").cast("int").alias("grade")).dropna()
             .orderBy(F.xxhash64(id_col), id_col, "grade").limit(max_texts))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t).astype(np.int32).tobytes() for t in texts], dtype=object)

    rows = (docs.select(id_col, text_col).join(F.broadcast(rated), id_col)
            .select(id_col, "grade", packed(text_col).alias("cells")).toPandas()
            .sort_values([id_col, "grade"], kind="stable"))
    return train([np.frombuffer(c, np.int32) for c in rows["cells"]],
                 rows["grade"].to_numpy(int), n_grades)


def grade(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """Add ``expected_grade`` and ``p_top``, the probability of the highest grade.

    Columns of these names are replaced.  A null text is graded as an empty one.
    """
    @F.pandas_udf("expected_grade double, p_top double")
    def graded(texts: pd.Series) -> pd.DataFrame:
        above = [model.above(features(t)) for t in texts]
        return pd.DataFrame({"expected_grade": [float(a.sum()) for a in above],
                             "p_top": [float(a[-1]) for a in above]}, dtype="float64")

    scored = without(docs, "expected_grade", "p_top").withColumn("__graded", graded(text_col))
    return scored.select("*", "__graded.*").drop("__graded")
