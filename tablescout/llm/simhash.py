"""Near-duplicates by SimHash: fingerprints, links of few differing bits, groups."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.llm.components import connected_components
from tablescout.llm.text import cut

SEED = 42


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long.

    A-Z are lower-cased; shingles of ``shingle`` words count as often as they occur, and a
    shorter text is one shingle.  A bit is set if it is set in over half of the shingles'
    XXH64 hashes.  A null text or one without words has fingerprint 0.
    """
    one = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)

    def simhash(text: str | None) -> int:
        words = (text or "").encode("utf-8", "replace").lower().split()
        if not words:
            return 0
        n = max(1, len(words) - shingle + 1)
        runs = [b" ".join(words)] if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, n)
        cells = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
        ones = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ one
        return int(np.packbits(ones.ravel() * 2 > n, bitorder="little").view(np.int64)[0])

    @F.pandas_udf("long")
    def simhashes(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t) for t in texts], dtype="int64")

    return simhashes(text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Give every row its fingerprint and the group of texts that it belongs to.

    Returns ``(id, fingerprint, component_id)`` with one row per input row.  Fingerprints
    link if they differ in at most ``max_bits`` bits; ``component_id`` is the smallest id
    reachable over links, the row's own included.  Rows without an id get their text's
    group but don't name or join groups.  An empty table gives an empty result.

    Rows of equal fingerprints form one class before any link is looked for, so a text with
    millions of copies takes part once.
    """
    prints = cut(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")))
    classes = cut(prints.groupBy("fp").agg(F.min("id").alias("rep")))
    groups = connected_components(fingerprint_links(classes, max_bits))
    named = (classes.join(groups, F.col("rep") == F.col("node"), "left")
             .select("fp", F.coalesce("component", "rep").alias("component_id")))
    return (prints.join(named, "fp")
            .select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"))


def _signed(bits: int) -> int:
    """The long that has these 64 bits."""
    return bits - (bits >> 63 << 64)


def fingerprint_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``(a, b)`` of ``rep`` values whose ``fp`` differ in 1 to ``max_bits`` bits.

    The 64 bits are cut into so few segments that two linked fingerprints differ by at most
    one bit in one of them.  There they share either the whole segment or the variant that
    leaves out the differing bit.  A variant joins only rows where that bit is 0 with rows
    where it is 1, so equal segments meet once and not once for every bit.
    """
    segments = max_bits // 2 + 1
    edges = [64 * s // segments for s in range(segments + 1)]
    zeros, ones = [], []
    for s, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = F.shiftrightunsigned("fp", lo).bitwiseAND(_signed((1 << (hi - lo)) - 1))
        whole = F.array(F.struct(F.lit(s * 128 + 64).alias("variant"), part.alias("rest")))
        bits = F.array(*(F.lit(_signed(1 << i)).cast("long") for i in range(hi - lo)))
        left_out = F.transform(bits, lambda m, i: F.struct(
            (i + s * 128).alias("variant"), part.bitwiseAND(F.bitwise_not(m)).alias("rest"),
            (part.bitwiseAND(m) != 0).alias("one")))
        for side, fitting in ((zeros, F.filter(left_out, lambda v: ~v["one"])), (ones, F.filter(left_out, lambda v: v["one"]))):
            side += [whole, F.transform(fitting, lambda v: F.struct(v["variant"].alias("variant"), v["rest"].alias("rest")))]
    known = classes.where("rep is not null")
    left = known.select(F.col("rep").alias("a"), F.col("fp").alias("fp_a"), F.inline(F.concat(*zeros)))
    right = known.select(F.col("rep").alias("b"), F.col("fp").alias("fp_b"), F.inline(F.concat(*ones)))
    near = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))).between(1, max_bits)
    return left.join(right, ["variant", "rest"]).where(near).select("a", "b")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Keep of each group of near-duplicates the row of smallest id.

    Rows of the same id count as one document and leave one row.  Rows without an id stay, as
    nothing names them.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    named = docs.where(F.col(id_col).isNotNull()).join(first, id_col, "left_semi").dropDuplicates([id_col])
    return named.union(docs.where(F.col(id_col).isNull()))
