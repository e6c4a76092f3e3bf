"""Named corpus jobs: functions of (spark, tables_dir) over whole tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.llm import byte_bpe, domain_lm, license_scan, mixing, quality_model, quality_rules, sharding
from tablescout.llm import simhash, spelling, token_counts, url_filter, vector_codes, vector_links
from tablescout.llm.text import cut

#: Names of the shards that hold the document collection.
SHARDS = tuple(f"shard-{i:03d}" for i in range(128))
#: Sources take these weights in turn, in order of their names.
SOURCE_WEIGHTS = (5, 2, 1)
MULTILINGUAL_RANKS, MERGED_PIECES = "byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"
#: Grades of a rated text, worst first: unreadable, abusive, good.
GRADES = 3
URL_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shard_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place(_table(spark, tables_dir, "documents"), SHARDS)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many unigram tokens every document has, to plan training budgets."""
    pieces = token_counts.ranked_pieces(_tokenizer_file(MERGED_PIECES, tokenizer_dir))
    return _table(spark, tables_dir, "documents").select(
        "doc_id", token_counts.token_count(F.col("text"), pieces).alias("n_tokens"))


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    codec = byte_bpe.Codec(byte_bpe.read_ranks(_tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)))
    coded = _table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), codec).alias("ids"))
    return coded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), codec), 256).alias("decoded_sha256"))


def fit_document_grades(docs: DataFrame, labels: DataFrame) -> quality_model.GradeModel:
    """Train the classifier on rated documents: 0 for bad text, 1 for abuse in good text, 2 for the rest."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("toxic") == 0, 2)
    return quality_model.fit_grades(docs, labels.select("doc_id", grade.alias("grade")), GRADES)


def document_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected grade of every document and the probability that it is good."""
    docs = _table(spark, tables_dir, "documents")
    model = fit_document_grades(docs, _table(spark, tables_dir, "labels"))
    return (quality_model.grade(docs.select("doc_id", "text"), model)
            .select("doc_id", "expected_grade", "p_top", (F.col("p_top") >= 0.5).alias("kept")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether they keep it."""
    measured = cut(_table(spark, tables_dir, "documents").select("doc_id", quality_rules.measure(F.col("text")).alias("m")))
    judged = quality_rules.judge(measured, F.col("m"), quality_rules.fit_votes(measured, F.col("m")))
    return judged.select("doc_id", *(F.col(f"m.{c}") for c in quality_rules.MEASURES[:5]), "base_failed", "kept", "p_quality")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from every document."""
    return mixing.mix_report(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)


def dialogue_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much better a model of conversations predicts every document than one of all documents."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    models = domain_lm.fit_models(_table(spark, tables_dir, "conversations"), docs)
    return domain_lm.score(docs, models, in_background=True)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, within its label."""
    return vector_links.link_vectors(_table(spark, tables_dir, "embeddings"), min_cosine=0.98)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every page's address is allowed or blocked, and the rule that says so."""
    judged = url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url", "html"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def vector_code_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short codes of all vectors and how much is lost by them, also by label."""
    coded, books = vector_codes.compress(_table(spark, tables_dir, "embeddings"))
    coded = cut(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256((books.text() if books else "").encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the documents and the usual forms they belong to."""
    counts = spelling.word_counts(_table(spark, tables_dir, "documents"))
    return spelling.group_variants(counts.where("n >= 2"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names or states."""
    scanned = license_scan.scan(_table(spark, tables_dir, "documents"))
    named = F.filter("found", lambda p: p["matches"] & (p["template"] < len(license_scan.NAMES)))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["first_word"])
    return scanned.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"),
        labels(F.filter("found", lambda p: p["matches"])).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda p: p["similarity"])), F.lit(0.0)).alias("score"))
