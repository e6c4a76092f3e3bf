"""The end-to-end analysis: profile, clean, profile again, join, then statistics and findings.

Intermediate tables are written to the session's shared folder and read
back, which cuts the lineage between stages and lets a rerun after a stop
pick up every stage that already finished (each stage's folder is replaced
as a whole, never appended to).
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescout.operators import clean as C
from tablescout.operators import domain as D
from tablescout.operators import findings as N
from tablescout.operators import profile as P
from tablescout.operators import relate as J
from tablescout.operators import stats as A
from tablescout.session import output_path, path_exists
from tablescout.sources import uploads as U
from tablescout.sources.tables import data_columns


@dataclass
class Analysis:
    cleaned: dict[str, DataFrame]
    results: dict[str, C.CleanResult]
    infos: list[P.ColumnInfo]
    relationships: list[J.Relationship]
    primary: str
    joined: DataFrame
    join_log: list[J.JoinStep]
    roles: P.TableRoles


def stage(spark: SparkSession, path: str, build, resume: bool = True) -> DataFrame:
    """Write a stage's frame once (replace, never append) and return it read back."""
    if not (resume and path_exists(spark, os.path.join(path, "_SUCCESS"))):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_key(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:12]


def analyze(spark: SparkSession, tables: dict[str, DataFrame], workdir: str,
            resume: bool = True, parallel: int = 4) -> Analysis:
    """Profile, clean (written per table, ``parallel`` at once), profile again, relate and join."""
    infos = P.profile_columns(tables)
    results = C.clean_tables(tables, infos, parallel=parallel)

    def write(name: str) -> DataFrame:
        written = stage(spark, os.path.join(workdir, "cleaned", name), lambda: results[name].df, resume)
        results[name].release()
        return written

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        cleaned = dict(zip(results, pool.map(write, results)))
    infos2 = P.profile_columns(cleaned)
    rels = J.infer_relationships(cleaned, infos2)
    roles = P.table_roles(infos2)
    primary = P.choose_primary(roles)
    joined, log = J.integrate_tables(cleaned, infos2, rels, primary)
    joined = stage(spark, os.path.join(workdir, "analysis_table"), lambda: joined, resume)
    joined_roles = _joined_roles(joined, roles[primary])
    return Analysis(cleaned, results, infos2, rels, primary, joined, log, joined_roles)


def _joined_roles(joined: DataFrame, primary_roles: P.TableRoles) -> P.TableRoles:
    """Roles of the joined table: the primary table's columns first, then the joined ones."""
    extra = P.table_roles(P.profile_columns({"joined": joined}))["joined"]
    def merge(a, b):
        return a + [c for c in b if c not in a]
    return P.TableRoles("joined", data_columns(joined),
                        merge(primary_roles.measures, extra.measures),
                        merge(primary_roles.dimensions, extra.dimensions),
                        merge(primary_roles.dates, extra.dates),
                        merge(primary_roles.numeric_columns, extra.numeric_columns),
                        extra.rows)


def context(a: Analysis) -> N.Context:
    return N.Context(a.joined, a.roles.measures, a.roles.dimensions, a.roles.dates)


def analyze_tables(spark: SparkSession, tables: dict[str, DataFrame], label: str) -> Analysis:
    return analyze(spark, tables, output_path(spark, "analysis", label))


def key_metrics_frame(spark: SparkSession, a: Analysis) -> DataFrame:
    return spark.createDataFrame(A.key_metric_rows(a.joined, a.roles.measures),
                                 "position int, measure string, mean double, first_value double, "
                                 "last_value double, change_pct double")


def quality_frame(spark: SparkSession, a: Analysis, lexicon: D.Lexicon) -> DataFrame:
    cands = D.domain_candidates(spark, D.domain_scores(spark, a.cleaned, lexicon)).collect()
    joins = sum(1 for s in a.join_log if s.action == "joined")
    return N.quality_overview(spark, a.joined, data_columns(a.joined), cands, joins,
                              len(a.roles.measures), len(a.roles.dimensions))


def executive_summary(spark: SparkSession, a: Analysis, lexicon: D.Lexicon) -> DataFrame:
    """Headline metrics, stories, quality and patterns in one frame, by section."""
    ctx = context(a)
    km = key_metrics_frame(spark, a).select(
        F.lit("key_metrics").alias("section"), "position", F.lit("metric").alias("kind"),
        F.col("measure").alias("subject"), F.col("mean").alias("value"),
        F.lit("info").alias("severity"),
        F.format_string("change %.2f%% from first to last", F.col("change_pct")).alias("detail"))
    parts = [km]
    for section, frame in (("data_stories", N.data_stories(spark, ctx)),
                           ("quality_overview", quality_frame(spark, a, lexicon)),
                           ("pattern_overview", N.pattern_overview(spark, ctx))):
        parts.append(frame.select(F.lit(section).alias("section"), *frame.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def auto_eda_run(spark: SparkSession, lines: DataFrame, cells: DataFrame, lexicon: D.Lexicon,
                 workdir: str, resume: bool = True) -> DataFrame:
    """Load uploads, analyze, and write every output; returns (position, output, rows)."""
    written: list[tuple[str, int]] = []

    def save(name: str, build) -> DataFrame:
        df = stage(spark, os.path.join(workdir, name), build, resume)
        written.append((name, df.count()))
        return df

    save("manifest", lambda: U.manifest(lines, cells))
    tables = U.loaded_tables(spark, lines, cells)
    # Uploads are many and mostly small, so their jobs wait for each other more than for the cluster.
    a = analyze(spark, tables, workdir, resume, parallel=12)
    rows = {i.table_name: i.rows for i in a.infos}  # counted in the written tables
    written += [(f"cleaned_{name}", rows[name]) for name in tables]
    save("cleaning_audit", lambda: C.audit_frame(spark, a.results))
    save("relationships", lambda: J.relationships_frame(spark, a.relationships))
    save("join_log", lambda: J.join_log_frame(spark, a.join_log))
    written.append(("analysis_table", a.joined.count()))
    ctx = context(a)
    save("key_metrics", lambda: key_metrics_frame(spark, a))
    save("data_stories", lambda: N.data_stories(spark, ctx))
    save("quality_overview", lambda: quality_frame(spark, a, lexicon))
    save("pattern_overview", lambda: N.pattern_overview(spark, ctx))
    save("business_actions", lambda: N.business_actions(spark, ctx))
    return spark.createDataFrame([(i + 1, n, k) for i, (n, k) in enumerate(written)],
                                 "position int, output string, rows bigint")

