"""From raw documents to shuffled training tokens, in stages that each read what the last kept.

``STAGES`` lists each stage's name and its function of (spark, docs, tables_dir).  All but the
last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.llm import byte_bpe, mixing, quality_model, quality_rules, queries, simhash
from tablescout.llm.text import cut
from tablescout.session import new_output_path


def keep_good_grades(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely bad or abusive than good."""
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    graded = quality_model.grade(docs, queries.fit_document_grades(docs, labels))
    return graded.where("p_top >= 0.5").select(*docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the weighed quality rules find bad."""
    measured = docs.withColumn("__m", quality_rules.measure(F.col("text")))
    model = quality_rules.fit_votes(cut(measured.select("__m")), F.col("__m"))
    return quality_rules.judge(measured, F.col("__m"), model).where("kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents by source weight, in shuffled shards; some come twice."""
    return mixing.mix(docs, queries.SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into token ids, packed as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_RANKS))
    coded = docs.withColumn("token_ids", byte_bpe.encode(F.col("text"), byte_bpe.Codec(ranks)))
    return coded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality_classifier", keep_good_grades),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", keep_one_of_each),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the table of documents; each result is written and read again."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    folder = new_output_path(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
