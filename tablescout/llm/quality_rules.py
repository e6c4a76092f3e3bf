"""Quality rules that vote, weighed by how accurate they prove on the whole collection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.llm.text import without

#: What ``measure`` finds in a text, all longs.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals", "n_letters", "n_distinct", "n_marked_words")
SYMBOLS = b"#*$%&|<>"
WINDOW = 5


def measure(text: Column) -> Column:
    """Counts of one text as a struct of ``MEASURES``; a null text counts as empty.

    ``word_chars``: code points in words.  ``n_symbols``: characters of ``SYMBOLS``.
    ``n_dup_lines``: lines with a word that equal an earlier line.  ``n_repeat_words``: words
    in windows of five that occur twice or more, first occurrences included.
    ``n_marked_words``: symbols right before a space.
    """
    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t or "") for t in texts], columns=list(MEASURES), dtype="int64")

    return counts(text)


def _measure(text: str) -> tuple[int, ...]:
    data = text.encode("utf-8", "replace")
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    points = len(data) - seen[0x80:0xC0].sum()  # continuation bytes don't start a code point
    capitals = seen[65:91].sum()
    return (len(words), points - seen[list(b" \t\n\r\x0b\x0c")].sum(), seen[list(SYMBOLS)].sum(),
            len(lines) - len(set(lines)), _repeated(words), len(lines),
            capitals, capitals + seen[97:123].sum(), len(set(words)),
            sum(data.count(bytes((s, 32))) for s in SYMBOLS))


def _repeated(words: list[bytes]) -> int:
    """Number of words inside windows that occur twice or more."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    once: set = set()
    twice = {w for w in windows if w in once or once.add(w)} if len(set(windows)) < len(windows) else ()
    count = end = 0
    for i, w in enumerate(windows if twice else ()):
        if w in twice:
            count += i + WINDOW - max(i, end)
            end = i + WINDOW
    return count


def votes(m: Column) -> dict[str, Column]:
    """Each rule's vote on a struct of ``MEASURES``: 1 for good text, -1 for bad, 0 to abstain."""
    def share(part: str, whole: str) -> Column:
        return m[part] / F.greatest(m[whole], F.lit(1))

    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, -1).when(good, 1).otherwise(0)

    long_enough = m["n_words"] >= 50
    symbols, capitals = share("n_symbols", "word_chars"), share("n_capitals", "n_letters")
    lines, repeats = share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words")
    marked, variety = share("n_marked_words", "n_words"), share("n_distinct", "n_words")
    return {
        "few_symbols": vote(symbols < 0.005, symbols > 0.05),
        "plain_word_ends": vote(marked < 0.01, marked > 0.2),
        "few_capitals": vote(capitals < 0.15, capitals > 0.4),
        "own_lines": vote((lines == 0) & (m["n_lines"] >= 3), lines > 0.3),
        "own_phrases": vote((repeats < 0.02) & long_enough, repeats > 0.2),
        "rich_wording": vote((variety > 0.3) & long_enough, (variety < 0.1) & long_enough),
    }


@dataclass(frozen=True)
class VoteModel:
    """Log odds of good text: ``prior``, and for each rule what a vote for bad or good adds."""

    prior: float
    weights: dict[str, tuple[float, float]]

    def probability(self, votes: dict[str, Column]) -> Column:
        odds = F.lit(self.prior)
        for rule, (bad, good) in self.weights.items():
            odds = odds + F.when(votes[rule] < 0, bad).when(votes[rule] > 0, good).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_votes(measured: DataFrame, m: Column) -> VoteModel:
    """Estimate from all rows, without labels, how each rule votes on good and on bad text.

    Rows with the same votes count together, so the driver gets at most 3 to the power of
    the number of rules rows, however many texts there are.
    """
    cast = votes(m)
    rows = measured.groupBy(*(v.alias(r) for r, v in cast.items())).count().toPandas()
    return estimate(rows[list(cast)].to_numpy(), rows["count"].to_numpy(float), list(cast))


def estimate(patterns: np.ndarray, counts: np.ndarray, rules: Sequence[str],
             tolerance: float = 1e-6, most_rounds: int = 100_000) -> VoteModel:
    """Expectation-maximisation over vote patterns (rows of -1, 0, 1) and their counts.

    A rule's accuracy is its share of right votes on good text, and that on bad text; to
    abstain says nothing, so short texts aren't held to be bad.  Starts from the belief that
    a text with any bad vote is bad.  Every rule starts with one made-up vote of each
    kind per class, so that no vote is ever proof, and is taken to be right at least half the
    time on either class.  Without rows the prior is even and no vote weighs anything.
    Goes on until no text's probability changes by ``tolerance``; raises an error if that isn't reached.
    """
    given = np.stack([patterns == v for v in (-1, 1)], axis=2).astype(float)
    good = np.where((patterns < 0).any(axis=1), 1e-3, 1 - 1e-3)
    for _ in range(most_rounds):
        prior = (counts @ good + 1) / (counts.sum() + 2)
        seen = [np.einsum("p,prv->rv", counts * side, given) + 1 for side in (good, 1 - good)]
        on_good, on_bad = (np.maximum(0.5, s[:, i] / s.sum(axis=1)) for s, i in zip(seen, (1, 0)))
        weights = np.log(np.stack([(1 - on_good) / on_bad, on_good / (1 - on_bad)], axis=1))
        odds = np.log(prior / (1 - prior)) + np.einsum("prv,rv->p", given, weights)
        last, good = good, 1 / (1 + np.exp(-odds))
        if len(good) == 0 or np.abs(good - last).max() < tolerance:
            break
    else:
        raise RuntimeError(f"the rules' accuracies still change after {most_rounds} rounds")
    return VoteModel(float(np.log(prior / (1 - prior))),
                     {r: tuple(map(float, w)) for r, w in zip(rules, weights)})


def base_failed(m: Column) -> Column:
    """Whether a text is too short (under 10 words) or over a fifth of it is repeated phrases."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def judge(measured: DataFrame, m: Column, model: VoteModel) -> DataFrame:
    """Add ``p_quality``, ``base_failed`` and ``kept``, replacing columns of these names."""
    return (without(measured, "p_quality", "base_failed", "kept")
            .withColumn("p_quality", model.probability(votes(m)))
            .withColumn("base_failed", base_failed(m))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_quality") >= 0.5)))
