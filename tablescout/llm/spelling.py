"""Grouping spelling variants: which words differ by one character, and which form is the usual one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.llm.text import cut

#: Letters are grouped by the lowest five bits of their code: a letter and its capital share a
#: group, and accented ones are dealt over them.  The trie's levels take common groups first.
GROUPS = [ord(c) & 31 for c in "eantirsoludcmpgbhvfyqzkjwx"] + [0, 27, 28, 29, 30, 31]
LETTERS = "A-Za-z\u00C0-\u00FF"
#: Words of one subtree that are searched together, and pairs or nodes that are looked at together.
SUBTREE, BLOCK = 40_000, 1 << 18
#: Distinct words that a task counts before it hands its counts on.
HELD = 500_000


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = 7) -> DataFrame:
    """How often each word of ``min_length`` letters or more occurs in all texts, as ``(word, n)``.

    Words are the longest runs of Latin letters, accented ones up to U+00FF included; A-Z are
    lower-cased.  A null text has no words.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(run.findall((text or "").encode("utf-8", "replace").lower().decode()))
                if len(seen) > HELD:
                    yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Trie:
    """Words of one length, arranged by how many letters of each of some groups they have.

    ``levels[i]`` lists the nodes below ``i + 1`` counts by their parent and last count, and the
    leaves' words are runs of ``words``.
    """

    def __init__(self, words: np.ndarray, groups: list[int]):
        letters = (words.view(np.uint8).reshape(len(words), -1) & 31) + 32 * np.arange(len(words))[:, None]
        counts = np.bincount(letters.ravel(), minlength=32 * len(words)).reshape(-1, 32)
        self.width = letters.shape[1] + 2
        self.levels, node = [], np.zeros(len(words), np.int64)
        for g in groups:
            nodes, node = np.unique(node * self.width + counts[:, g], return_inverse=True)
            self.levels.append(nodes)
        self.words = np.argsort(node, kind="stable")
        self.ends = np.cumsum(np.bincount(node))
        self.starts = np.concatenate([[0], self.ends[:-1]])


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place between a start and its end: which start it is from, and the place."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner]


def close_leaves(asked: Trie, known: Trie, surplus: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of leaves where ``known`` has up to ``surplus`` letters more and ``deficit`` less.

    Goes down both tries at once, depth first, block by block.  A step to a count that is one
    higher or lower spends the budget, so most branches end after a few levels.  The deficit is
    spent after the surplus, so two words of one length are found from one of them only.
    """
    width = known.width
    stack = [(0, np.array([[0, 0, surplus, deficit]]))]
    while stack:
        level, pairs = stack.pop()
        if level == len(known.levels):
            yield pairs[:, 0], pairs[:, 1]
            continue
        nodes, others = asked.levels[level], known.levels[level]
        first = np.searchsorted(nodes, pairs[:, 0] * asked.width)
        owner, child = _spread(first, np.searchsorted(nodes, (pairs[:, 0] + 1) * asked.width))
        count, (_, at, more, less) = nodes[child] % asked.width, pairs[owner].T
        found = []
        for step, able in ((0, slice(None)), (1, more > 0), (-1, (more == 0) & (less > 0) & (count > 0))):
            wanted = at[able] * width + count[able] + step
            place = np.minimum(np.searchsorted(others, wanted), len(others) - 1)
            hit = others[place] == wanted
            found.append(np.column_stack([child[able], place, more[able] - (step > 0), less[able] - (step < 0)])[hit])
        pairs = np.concatenate(found)
        stack += [(level + 1, pairs[i:i + BLOCK]) for i in range(0, len(pairs), BLOCK)]


def one_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether words, as rows of letters, differ by exactly one letter put in or replaced."""
    size, more = short.shape[1], long.shape[1] - short.shape[1]
    front = np.logical_and.accumulate(short == long[:, :size], axis=1).sum(axis=1)
    back = np.logical_and.accumulate(short[:, ::-1] == long[:, more:][:, ::-1], axis=1).sum(axis=1)
    return front + back >= size if more else front + back == size - 1


def close_words(asked: np.ndarray, known: np.ndarray, groups: list[int], surplus: int,
                deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words in ``asked`` and ``known`` that differ by one letter, each pair once.

    The budget is for the letters of these groups; the words' other groups fit already.
    """
    mine, theirs = Trie(asked, groups), Trie(known, groups)
    rows = [w.view(np.uint8).reshape(len(w), -1) for w in (asked, known)]
    block = max(1, 16 * BLOCK // rows[1].shape[1])
    for a, b in close_leaves(mine, theirs, surplus, deficit):
        leaf, one = _spread(mine.starts[a], mine.ends[a])
        start, end = theirs.starts[b[leaf]], theirs.ends[b[leaf]]
        if asked is known:  # in one leaf, each word looks only at those after it
            start = np.where((a == b)[leaf], one + 1, start)
        pairs = np.cumsum(end - start)
        edges = [0, *np.searchsorted(pairs, np.arange(block, pairs[-1], block)).tolist(), len(one)]
        for lo, hi in zip(edges, edges[1:]):
            owner, other = _spread(start[lo:hi], end[lo:hi])
            first, second = mine.words[one[lo:hi][owner]], theirs.words[other]
            near = one_apart(rows[0][first], rows[1][second])
            yield first[near], second[near]


def _letter_count(word: str, group: int) -> F.Column:
    """How many letters of a group a word has."""
    letters = "".join(c for c in map(chr, range(0x41, 0x100)) if ord(c) & 31 == group and re.match(f"[{LETTERS}]", c))
    return F.length(word) - F.length(F.translate(word, letters, "")) if letters else F.lit(0)


def near_words(words: DataFrame) -> DataFrame:
    """All words that differ by exactly one letter put in, left out or replaced.

    ``words`` has distinct ``word`` and their counts ``n``.  Returns ``(word, near, near_n)``,
    every pair in both directions.

    The trie's upper levels, with the length above them, divide the words into subtrees, which
    tasks search on their own.  A word is also sent to the subtrees that its budget reaches, with
    what is left of it.  Levels are added until each subtree fits a task.
    """
    length, depth = F.length("word"), 1
    while True:
        depth += 1
        counts = [_letter_count("word", g) for g in GROUPS[:depth]]
        largest = words.groupBy(length, *counts).count().agg(F.max("count")).first()[0] or 0
        if largest <= SUBTREE or depth == len(GROUPS):
            break
    top = [F.col(f"c{i}") for i in range(depth)]

    def visit(more: int, surplus: int, deficit: int, up: int = -1, down: int = -1) -> F.Column:
        moved = [c + int(i == up) - int(i == down) if i in (up, down) else c for i, c in enumerate(top)]
        return F.struct(F.array(length + more, *moved).alias("subtree"), F.lit(surplus).alias("surplus"), F.lit(deficit).alias("deficit"))

    visits = [visit(0, 1, 1), visit(1, 1, 0)]
    for i in range(depth):
        visits += [visit(1, 0, 0, i), visit(0, 0, 1, i), *(visit(0, 0, 0, i, j) for j in range(i + 1, depth))]
    sent = (words.select("word", "n", *(c.alias(f"c{i}") for i, c in enumerate(counts)))
            .select("word", "n", F.inline(F.array(*visits))).where(F.array_min("subtree") >= 0))

    def search(rows: pa.Table) -> pa.Table:
        words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
        kinds = np.column_stack([[len(w) for w in words], rows.column("surplus").to_numpy(), rows.column("deficit").to_numpy()])
        groups = {tuple(k.tolist()): np.flatnonzero((kinds == k).all(axis=1)) for k in np.unique(kinds, axis=0)}
        coded = {k: np.array([words[i].encode("latin-1") for i in at], f"S{k[0]}") for k, at in groups.items()}
        here, found = next((k for k in groups if k[1:] == (1, 1)), None), [np.zeros((2, 0), np.int64)]
        for k in groups if here else ():
            found += [np.stack([groups[k][a], groups[here][b]]) for a, b in close_words(coded[k], coded[here], GROUPS[depth:], *k[1:])]
        one, other = np.concatenate(found, axis=1)
        return pa.table({"word": pa.array([words[i] for i in one], pa.string()), "n": n[one],
                         "near": pa.array([words[i] for i in other], pa.string()), "near_n": n[other]})

    pairs = sent.groupBy("subtree").applyInArrow(search, "word string, n long, near string, near_n long")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def group_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """Add to every word its usual form and the root that forms lead to.

    ``words`` has distinct ``word`` and their counts ``n``, as :func:`word_counts` returns them.
    ``form`` is the most frequent word that is one letter apart, the first by code point on ties,
    if it is at least ``factor`` times as frequent, else null; ``form_n`` is its count.  ``n_near``
    counts all words that are one letter apart.  ``root`` is the last of the chain of forms, the
    word itself if it has none.  No words give an empty table.
    """
    words = cut(words.select("word", "n"))
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    usual = -F.col("best.less") >= factor * F.col("n")
    formed = cut(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    # Counts grow by the factor at each step, so chains are short, and each turn doubles what is known of them.
    roots, going = formed.where("form is not null").select("word", F.col("form").alias("root")), True
    while going:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        going = bool(roots.where("moved").limit(1).count())
        roots = roots.select("word", "root")
    return (formed.join(roots, "word", "left")
            .select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")))
