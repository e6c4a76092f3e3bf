"""Scoring texts by how much better a target domain's language model predicts them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.llm.text import without

#: Token ids below the vocabulary's words: the start of a text, and any other word.
START, OTHER = 0, 1
#: Distinct words that a task counts before it hands its counts on, and whose ids it remembers.
HELD, REMEMBERED = 100_000, 400_000
#: Texts that are handled at a time, and words of the collections for each group of pairs.
TEXTS, GROUP_WORDS = 2_000, 2_000_000


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _hashes(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


class KnownWords(dict):
    """Token ids by word, remembered up to a bound.

    A word that isn't remembered gets a negative number first.  :meth:`settle` then looks up all of
    these at once, by their hashes.
    """

    def __init__(self, vocabulary: tuple[np.ndarray, np.ndarray]):
        super().__init__()
        self.hashes, self.ids = vocabulary
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = -len(self.new)
        return number

    def settle(self, tokens: np.ndarray) -> np.ndarray:
        """The tokens with ids for the words that were new."""
        if self.new:
            found = np.full(len(self.new), OTHER, np.int64)
            if len(self.hashes):
                wanted = _hashes(self.new)
                at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
                found = np.where(self.hashes[at] == wanted, self.ids[at], OTHER)
            unsettled = tokens < 0
            tokens[unsettled] = found[-tokens[unsettled] - 1]
            if len(self) > REMEMBERED:
                self.clear()
            else:
                self.update(zip(self.new, found.tolist()))
                for word in self.new:
                    if len(word) > 64:
                        del self[word]
            self.new = []
        return tokens


@dataclass(frozen=True)
class DomainModels:
    """Two bigram models over one vocabulary; the first of each two rows is the target's.

    ``words`` are the vocabulary's sorted 64-bit hashes and ``ids`` their tokens, which begin with
    the most frequent word, so that most are small numbers.  ``single`` counts each token,
    ``leaning`` has what each current token adds to a pair's count, ``before`` how often each
    token comes before another, plus the smoothing.  ``pairs`` is a table of packed pair
    counts, in ``groups`` groups by the hash of the pair.
    """

    words: np.ndarray
    ids: np.ndarray
    single: np.ndarray
    min_count: int
    leaning: np.ndarray
    before: np.ndarray
    pairs: DataFrame
    groups: int


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, given by its hash, occurs, and how often as a text's last, by ``wanted``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
        last: dict[bool, Counter] = {True: Counter(), False: Counter()}

        def counted() -> Iterator[pd.DataFrame]:
            for wanted, found in seen.items():
                if found:
                    yield pd.DataFrame({"wanted": wanted, "word": _hashes(found), "n": list(found.values()),
                                        "ends": [last[wanted][w] for w in found]})
                found.clear()
                last[wanted].clear()

        for batch in batches:
            for wanted, text in zip(batch["wanted"], batch["text"]):
                words = _words(text)
                seen[wanted].update(words)
                last[wanted].update(words[-1:])
                if len(seen[wanted]) > HELD:
                    yield from counted()
        yield from counted()

    sums = [F.sum(F.when(F.col("wanted") == w, F.col(c)).otherwise(0)).alias(f"{c}{i}")
            for c in ("n", "ends") for i, w in enumerate((True, False))]
    return texts.mapInPandas(count, "wanted boolean, word long, n long, ends long").groupBy("word").agg(*sums)


def pair_ids(texts: list[str | None], ids: KnownWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For all texts in a row: previous token * size + current token, and each text's length."""
    runs = [[START, *map(ids.__getitem__, _words(t))] for t in texts]
    lengths = np.array([len(r) - 1 for r in runs], np.int64)
    flat = ids.settle(np.fromiter(chain.from_iterable(runs), np.int64, lengths.sum() + len(runs)))
    pairs = flat[:-1] * size + flat[1:] if len(flat) else flat
    starts = np.cumsum(lengths + 1)[:-1]
    return np.delete(pairs, starts - 1), lengths


def _grouped(pairs: np.ndarray, groups: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the pairs of each group that has any."""
    group = ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(groups)
    order = np.argsort(group.astype(np.uint16 if groups < 1 << 16 else np.int64), kind="stable")
    found, starts = np.unique(group[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))


def _packed(values: np.ndarray) -> bytes:
    """First bytes of all values, then second ones and so on: most are small, so this compresses well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _packed_pairs(pairs: np.ndarray, size: int) -> bytes:
    """Previous tokens, then current ones."""
    return _packed(np.concatenate([pairs // size, pairs % size]).astype(np.int32))


def _unpacked_pairs(data: bytes, size: int) -> np.ndarray:
    before, now = _unpacked(data, np.int32).reshape(2, -1).astype(np.int64)
    return before * size + now


def fit_models(target: DataFrame, background: DataFrame, min_count: int = 5,
               smoothing: float = 20.0) -> DomainModels:
    """Count word pairs of both collections, whole, for two matched models.

    Both frames have a ``text`` column.  The models share vocabulary, order and smoothing, so
    only the collections make their losses differ.  A pair's probability leans on the current
    word's own as if that had been seen ``smoothing`` times.  The vocabulary has every word that
    occurs ``min_count`` times in both collections together.  It is held by the driver and each
    task; the pair counts, which grow faster, stay in a table.
    """
    both = target.select("text", F.lit(True).alias("wanted")).union(background.select("text", F.lit(False)))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = batch["n0"] + batch["n1"] >= min_count
            counts = batch[["n0", "n1", "ends0", "ends1"]].to_numpy(np.float32).T
            yield pd.DataFrame({"words": [batch["word"][known].to_numpy(np.int64).tobytes()], "counts": [counts[:, known].tobytes()],
                                "others": [counts[:, ~known].sum(axis=1, dtype=np.float64).tobytes()]})

    packed = word_counts(both).mapInPandas(pack, "words binary, counts binary, others binary").collect()
    words = np.concatenate([np.empty(0, np.int64), *(np.frombuffer(r["words"], np.int64) for r in packed)])
    others = sum((np.frombuffer(r["others"]) for r in packed), np.zeros(4))
    counts = np.concatenate([np.empty((4, 0), np.float32), *(np.frombuffer(r["counts"], np.float32).reshape(4, -1) for r in packed)], axis=1)
    del packed
    often = np.argsort(-(counts[0] + counts[1]), kind="stable")
    words, counts = words[often], np.concatenate([np.stack([np.zeros(4), others], axis=1).astype(np.float32), counts[:, often]], axis=1)
    order = np.argsort(words)
    words, ids = words[order], (order + 2).astype(np.int32)
    single, ends, size = counts[:2], counts[2:], counts.shape[1]
    before = single - ends + np.float32(smoothing)
    before[:, START] += ends.sum(axis=1, dtype=np.float64)  # every text with words has one start and one end
    groups = 1 + int(single.sum(dtype=np.float64) / GROUP_WORDS)
    leaning = single + 1
    leaning[:, START] = 0  # no text has a start inside
    leaning *= (smoothing / leaning.sum(axis=1, keepdims=True, dtype=np.float64)).astype(np.float32)
    shared = target.sparkSession.sparkContext.broadcast((words, ids))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids = KnownWords(shared.value)
        for batch in batches:
            for wanted, part in batch.groupby("wanted"):
                for at in range(0, len(part), TEXTS):
                    pairs, n = np.unique(pair_ids(part["text"].iloc[at:at + TEXTS].tolist(), ids, size)[0], return_counts=True)
                    rows = [(g, bool(wanted), _packed_pairs(pairs[i], size), _packed(n[i].astype(np.int32))) for g, i in _grouped(pairs, groups)]
                    yield pd.DataFrame(rows, columns=["group", "wanted", "pairs", "n"])

    pairs = both.mapInPandas(count, "group long, wanted boolean, pairs binary, n binary")
    return DomainModels(words, ids, single, min_count, leaning, before, pairs, groups)


def _own_counts(text: np.ndarray, now: np.ndarray, size: int) -> np.ndarray:
    """For each word of texts in a row: how often its own text has the word before it followed by any
    word, and how often it has the word itself; 65,535 at most."""
    _, place, n = np.unique(text * size + now, return_inverse=True, return_counts=True)
    as_now, first = n[place], np.diff(text, prepend=-1) != 0
    last = now[np.append(np.flatnonzero(first)[1:] - 1, len(now) - 1)] if len(now) else now
    followed = as_now - (now == np.repeat(last, np.diff(np.append(np.flatnonzero(first), len(now)))))
    return np.minimum(np.stack([np.where(first, 1, np.roll(followed, 1)), as_now]), 65_535).astype(np.uint16)


def score(docs: DataFrame, models: DomainModels, text_col: str = "text", in_background: bool = False) -> DataFrame:
    """Add ``n_tokens``, the mean ``target_loss`` and ``background_loss``, and ``loss_difference``.

    The difference is target minus background per token: the lower, the more a text reads
    like the target.  A null text or one without words has no tokens and null losses.
    Columns of these names are replaced, and the text is left out.  The texts' pairs are joined
    with the models' pair counts group by group, and their losses summed up by text.

    If the texts are ``in_background`` themselves, that model would know each text by heart.  So
    what a text has added to the background's counts is taken out again before it is scored, and
    a word that is only known by this text counts as any other word.
    """
    context = docs.sparkSession.sparkContext
    shared, tables = context.broadcast((models.words, models.ids)), context.broadcast((models.leaning, models.before, models.single))
    size, groups, min_count = models.before.shape[1], models.groups, models.min_count
    names = ("n_tokens", "target_loss", "background_loss", "loss_difference")
    kept = without(docs, text_col, *names)
    columns = kept.columns

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, chunk = KnownWords(shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                pairs, lengths = pair_ids(part.column(0).to_pylist(), ids, size)
                text = np.repeat(np.arange(len(lengths), dtype=np.int16), lengths)
                order = np.argsort(pairs, kind="stable")
                own = _own_counts(text.astype(np.int64), pairs % size, size)[:, order] if in_background else None
                pairs, text = pairs[order], text[order]
                others = pa.RecordBatch.from_arrays([*part.columns[1:], pa.array(lengths)], [*(str(i) for i in range(len(columns))), "n"])
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, others.schema) as out:
                    out.write_batch(others)
                rows = [(chunk, 0, len(lengths), sink.getvalue().to_pybytes(), b"", b"", b"")]
                rows += [(chunk, g, len(lengths), None, _packed_pairs(pairs[i], size), _packed(text[i]), b"" if own is None else _packed(own[:, i].ravel()))
                         for g, i in _grouped(pairs, groups)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.binary()))],
                    ["chunk", "group", "texts", "others", "pairs", "text", "own"])
                chunk += 1

    def answer(asked: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        leaning, before, single = tables.value
        scale = leaning[1, OTHER] / (single[1, OTHER] + 1)  # what one count of a word adds to a pair
        seen = []
        for wanted in (True, False):
            own = counted[counted["wanted"] == wanted]
            pairs = np.concatenate([np.empty(0, np.int64), *(_unpacked_pairs(p, size) for p in own["pairs"])])
            n = np.concatenate([np.empty(0, np.int32), *(_unpacked(x, np.int32) for x in own["n"])])
            keys, place = np.unique(pairs, return_inverse=True)
            seen.append((np.append(keys, -1), np.append(np.bincount(place, n, len(keys)), 0)))
        losses = []
        for texts, packed, text, own in zip(asked["texts"], asked["pairs"], asked["text"], asked["own"]):
            pairs, text = _unpacked_pairs(packed, size), _unpacked(text, np.int16)
            first, now = pairs // size, pairs % size
            sums = np.zeros((2, texts))
            for i, (keys, n) in enumerate(seen):
                at = np.searchsorted(keys[:-1], pairs)
                both, lean, base = np.where(keys[at] == pairs, n[at], 0), leaning[i, now], before[i, first]
                if i == 1 and in_background and len(pairs):
                    as_first, as_now = _unpacked(own, np.uint16).reshape(2, -1)
                    new = np.flatnonzero(np.concatenate([[True], (np.diff(pairs) != 0) | (np.diff(text) != 0)]))
                    times = np.repeat(np.diff(np.append(new, len(pairs))), np.diff(np.append(new, len(pairs))))
                    rare = [(t > OTHER) & (single[:, t].sum(axis=0) - n < min_count) for t, n in ((first, as_first), (now, as_now))]
                    both = np.where(rare[0] | rare[1], 0, both - times)
                    lean = np.where(rare[1], leaning[1, OTHER], lean - scale * as_now)
                    base = np.where(rare[0], before[1, OTHER], base - as_first)
                sums[i] = np.bincount(text, -np.log(np.maximum((both + lean) / base, 1e-300)), texts)
            losses.append(sums.tobytes())
        return pd.DataFrame({"chunk": asked["chunk"], "others": asked["others"], "losses": losses})

    def add_up(parts: pa.Table) -> pa.Table:
        others = next(o for o in parts.column("others").to_pylist() if o is not None)
        table = pa.ipc.open_stream(others).read_all()
        n = table.column("n").to_numpy()
        sums = sum(np.frombuffer(x, np.float64) for x in parts.column("losses").to_pylist()).reshape(2, -1)
        target, background = sums / np.maximum(n, 1)
        results = [pa.array(x, mask=n == 0) for x in (target, background, target - background)]
        return pa.Table.from_arrays([*table.columns, *results], [*(str(i) for i in range(len(columns))), *names])

    fields = [f"`{i}` {f.dataType.simpleString()}" for i, f in enumerate(kept.schema)]
    slim = docs.select(F.col(text_col).alias("text"), *(F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(columns)))
    asked = slim.mapInArrow(ask, "chunk long, group long, texts long, others binary, pairs binary, text binary, own binary")
    answered = (asked.groupBy("group").cogroup(models.pairs.groupBy("group"))
                .applyInPandas(answer, "chunk long, others binary, losses binary"))
    scored = answered.groupBy("chunk").applyInArrow(add_up, ", ".join(
        [*fields, "n_tokens long", "target_loss double", "background_loss double", "loss_difference double"]))
    return scored.toDF(*columns, *names)
