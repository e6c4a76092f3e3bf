"""Finding license texts in documents, whole, with small changes, or just by name."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
SEPARATORS = bytes.maketrans(
    bytes(c for c in range(128) if not chr(c).isalnum()) + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b" " * 66 + b"abcdefghijklmnopqrstuvwxyz")
#: Words whose hashes a task remembers, and the longest that it keeps.
REMEMBERED, LONGEST_KEPT = 500_000, 64
#: What stands in front of every text's hashes, so that texts without a hit stay in the join.
MARK = 0


@dataclass(frozen=True)
class Template:
    """A text to look for.

    A notice is found if at least ``similarity`` of the runs of ``run`` words in it and in the
    place found are common to both.  A name has runs of two words and must match wholly.
    """

    label: str
    text: str
    run: int = 5
    similarity: float = 0.8


def name(label: str, text: str) -> Template:
    """A name of a license."""
    return Template(label, text, 2, 1.0)


NAMES = (
    name("gpl", "gnu general public license"),
    name("apache", "apache license"),
    name("cc-by", "cc by"),
    name("mit", "mit license"),
)
#: Common notices, as their licenses ask for them, and one-line statements.
NOTICES = (
    Template("mit", "released under the MIT License"),
    Template("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
        the following conditions"""),
    Template("apache-2.0", "licensed under the Apache License, Version 2.0"),
    Template("apache-2.0", """you may not use this file except in compliance with the License. You may obtain a copy
        of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    Template("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    Template("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation"""),
    Template("bsd", """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met"""),
    Template("cc-by-4.0", "licensed under CC BY 4.0"),
    Template("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    Template("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    Template("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
)


class _WordHashes(dict):
    """64-bit hashes by word, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= LONGEST_KEPT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = value
        return value


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(SEPARATORS).split()


def run_hashes(words: Sequence[bytes], run: int, known: _WordHashes) -> np.ndarray:
    """A hash for the run of words that begins at each word but the last ones."""
    one = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    found = np.full(max(len(words) - run + 1, 0), run, np.uint64)
    for i in range(run if len(found) else 0):
        found = (found ^ one[i:i + len(found)]) * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
    return found.view(np.int64)


def scan(docs: DataFrame, templates: Sequence[Template] = NAMES + NOTICES, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """Find the templates in every text.

    Returns a row for each row of ``docs`` with its id, ``n_words`` and ``found``, an array of the
    places found: the template's number and ``label``, ``first_word`` and ``last_word`` (from 0),
    ``similarity``, and whether the place ``matches``, as it is as similar as the template asks
    for.  A null text is like an empty one: no words, nothing found.  Repeated rows and null ids
    stay as they are, and other columns are left out.

    All runs of words are hashed and joined with the templates' runs.  Hits whose place in the
    text is equally far from that in the template lie on one diagonal and vote for one place.
    Words put in or left out move the rest to a neighbouring diagonal, so such neighbours are
    merged.  A place's similarity follows from its votes: common runs by all runs of either.
    """
    spark = docs.sparkSession
    known = _WordHashes()
    lengths = sorted({t.run for t in templates})
    parts, rows = [words_of(t.text) for t in templates], []
    for i, (t, words) in enumerate(zip(templates, parts)):
        if len(words) < t.run:
            raise ValueError(f"a template needs {t.run} words at least: {t.text!r}")
        rows += [(h, lengths.index(t.run), i, at) for at, h in enumerate(run_hashes(words, t.run, known).tolist())]
    rows.append((MARK, -1, -1, 0))
    # A few dozen short texts, whatever the documents are.
    wanted = F.broadcast(spark.createDataFrame(rows, "hash long, kind int, template int, place int"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                counts, hashes, ends = [], [], [0]
                for text in part.column(1).to_pylist():
                    words = words_of(text)
                    own = np.full(1 + len(words) * len(lengths), MARK, np.int64)
                    for i, run in enumerate(lengths):
                        runs = run_hashes(words, run, known)
                        own[1 + i * len(words):][:len(runs)] = runs
                    counts.append(len(words))
                    hashes.append(own)
                    ends.append(ends[-1] + len(own))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(hashes)))], ["id", "n_words", "hashes"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .mapInArrow(hashed, f"id {kind}, n_words long, hashes array<long>")
             .select(F.monotonically_increasing_id().alias("row"), "id", "n_words", "hashes"))
    word = F.when(F.col("pos") > 0, F.col("pos") - 1 - F.col("kind") * F.col("n_words"))
    hits = (texts.select("row", "id", "n_words", F.posexplode("hashes").alias("pos", "hash")).join(wanted, "hash")
            .where(F.when(F.col("pos") == 0, F.col("kind") < 0).otherwise((F.col("kind") >= 0) & word.between(0, F.col("n_words") - 1))))
    diagonals = (hits.groupBy("row", "id", "n_words", "template", (word - F.col("place")).alias("diagonal"))
                 .agg(F.count("*").alias("votes"), F.min(word).alias("low"), F.max(word).alias("high")))
    of_template = lambda values: F.get(F.array(*map(F.lit, values)), F.col("template"))
    runs, run = of_template([len(w) - t.run + 1 for t, w in zip(templates, parts)]), of_template([t.run for t in templates])
    # Neighbours are diagonals that a fifth of the template lies between at most.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.floor(runs / 5)
    places = (diagonals.withColumn("apart", F.when(apart, 1).otherwise(0)).withColumn("place", F.sum("apart").over(order))
              .groupBy("row", "id", "n_words", "template", "place")
              .agg(F.sum("votes").alias("votes"), F.min("low").alias("low"), F.max("high").alias("high")))
    common = F.least("votes", runs)
    similarity = F.least(common / (runs + F.col("high") - F.col("low") + 1 - common), F.lit(1.0))
    found = F.when(F.col("template") >= 0, F.struct(
        "template", of_template([t.label for t in templates]).alias("label"), F.col("low").alias("first_word"),
        (F.col("high") + run - 1).alias("last_word"), similarity.alias("similarity"),
        (similarity >= of_template([t.similarity for t in templates])).alias("matches")))
    return (places.groupBy("row", "id", "n_words").agg(F.sort_array(F.collect_list(found)).alias("found"))
            .select(F.col("id").alias(id_col), "n_words", "found"))
