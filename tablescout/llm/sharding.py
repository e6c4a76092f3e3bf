"""Placing rows on shards through a lookup table that shards fill in turns."""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.llm.text import without

#: Prime, and over a hundred times a few hundred shards, so that their shares differ by under 1%.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the owning shard for each of a prime number of slots.

    Every shard prefers the slots in an order of its own: a start and a stride drawn from its
    name, which reach all slots because their number is prime.  In turns, each shard claims
    the first slot it prefers that is still free.  Shares differ by one slot at most, and
    when a shard leaves, nearly all slots of the others stay.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need distinct names, and at least one and at most one per slot")
    if slots < 3 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: the number must be a prime over 2")
    names = [s.encode() for s in shards]
    place = [zlib.crc32(b"start " + n) % slots for n in names]
    stride = [zlib.crc32(b"stride " + n) % (slots - 1) + 1 for n in names]
    owner = [-1] * slots
    for claimed in range(slots):
        turn = claimed % len(names)
        while owner[place[turn]] >= 0:
            place[turn] = (place[turn] + stride[turn]) % slots
        owner[place[turn]] = turn
    return np.array(owner)


def place(df: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, replacing columns of these names.

    Rows of equal key share a shard.  Rows without a key are spread by the hash of their
    other columns.  The broadcast table has ``slots`` rows, whatever the input's size.
    """
    df = without(df, "slot", "shard")
    others = [c for c, kind in df.dtypes if c != key and "map<" not in kind and "variant" not in kind]
    spread = F.when(F.col(key).isNull(), F.xxhash64(*others)) if others else F.lit(None).cast("long")
    table = df.sparkSession.createDataFrame(pd.DataFrame({
        "slot": np.arange(slots), "shard": np.array(shards, object)[lookup_table(shards, slots)]}))
    slot = F.pmod(F.coalesce(spread, F.xxhash64(key)), F.lit(slots))
    return df.withColumn("slot", slot).join(F.broadcast(table), "slot").select(*df.columns, "slot", "shard")
