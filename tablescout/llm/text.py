"""Text basics shared by the corpus operators: words, output columns, durable cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescout.session import shared_dir

#: A word is a run of anything but the six ASCII white-space characters.  ``bytes.split()``
#: cuts UTF-8 text at the same places.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def without(df: DataFrame, *names: str) -> DataFrame:
    """The frame without columns that an operator is about to add, whatever their case."""
    return df.drop(*names)


def cut(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder and go on from there.

    Later reads survive lost executors and don't repeat the work before the cut.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()
