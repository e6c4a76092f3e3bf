"""Column profiling, semantic typing and column roles.

Profiling runs one aggregate per table (all columns at once), unioned across
tables into a single Spark job.  The result has one row per column, so it is
small by construction; it is collected to make plan decisions (which columns
are measures, which rules apply) and re-exposed as DataFrames.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescout.functions import rules
from tablescout.functions.exprs import (
    col, is_date_text, is_datetime_type, is_number_text, is_numeric_type, name_has_any, trim_space,
)
from tablescout.sources.tables import data_columns, union_all

# HyperLogLog register count 2^16: relative standard error about 0.4%.
HLL_LG_K = 16
HLL_RSE = 0.004

_STRING_STATS = ("n_trim", "number_hits", "date_hits", "digit_hits", "sep_hits", "code_hits",
                 "length_sum", "distinct_trim")


@dataclass
class ColumnInfo:
    """Everything the rules need to know about one column."""

    table_name: str
    column_name: str
    position: int
    data_type: str
    spark_type: T.DataType
    rows: int
    non_null: int
    distinct: int
    string_stats: dict = field(default_factory=dict)
    semantic_type: str = ""
    role: str = ""

    @property
    def missing_pct(self) -> float:
        return 0.0 if self.rows == 0 else 100.0 * (self.rows - self.non_null) / self.rows

    @property
    def unique_pct(self) -> float:
        return 0.0 if self.rows == 0 else 100.0 * self.distinct / self.rows

    @property
    def is_numeric(self) -> bool:
        return is_numeric_type(self.spark_type)

    @property
    def is_string(self) -> bool:
        return isinstance(self.spark_type, T.StringType)

    def share(self, key: str) -> float | None:
        n = self.string_stats.get("n_trim")
        if not n:
            return None
        return self.string_stats[key] / n


def _sketch_distinct(c):
    """Distinct count from a HyperLogLog sketch (exact while the sketch is in list mode)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(HLL_LG_K)))


def _value_key(c, dt: T.DataType):
    """Exact-equality key of a value as text (negative zero folded into zero)."""
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return (c + F.lit(0.0)).cast("string")
    return c.cast("string")


#: Columns whose values one task counts at a time; this bounds its memory for wide tables.
COLUMNS_AT_ONCE = 4

#: Kinds of values, which are counted apart, as numbers and times are compared faster than their texts.
_VALUE_TYPES = {"whole": "long", "real": "double", "time": "timestamp_ntz", "other": "string", "v": "string"}


def _kind(dt: T.DataType) -> str:
    return ("v" if isinstance(dt, T.StringType) else "whole" if isinstance(dt, T.IntegralType)
            else "real" if isinstance(dt, (T.DoubleType, T.FloatType)) else "time" if isinstance(dt, T.TimestampNTZType) else "other")


def _cells(tables: dict[str, DataFrame], *kinds: str) -> DataFrame | None:
    """Every cell of every table, or those of some kinds, as (t, i, value under its kind): narrow explodes, no shuffle.

    Column i of table t appears with its values; i = 0 carries one marker cell per row so the
    row count rides along.
    """
    kinds, parts = kinds or tuple(_VALUE_TYPES), []
    for t, (name, df) in enumerate(tables.items()):
        cells = {k: [] for k in kinds}
        for i, (c, dt) in enumerate([(F.lit(0), T.LongType()), *((col(c), df.schema[c].dataType) for c in data_columns(df))]):
            if (kind := _kind(dt)) in cells:
                cells[kind].append(F.struct(F.lit(i).alias("i"), c.cast(_VALUE_TYPES[kind]).alias("x")))
        for kind, items in cells.items():
            values = [(F.col("c.x") if k == kind else F.lit(None).cast(_VALUE_TYPES[k])).alias(k) for k in kinds]
            parts += [df.select(F.lit(t).alias("t"), F.explode(F.array(*items[k:k + COLUMNS_AT_ONCE])).alias("c"))
                      .where("c.x is not null").select("t", "c.i", *values) for k in range(0, len(items), COLUMNS_AT_ONCE)]
    return union_all(parts) if parts else None


#: Texts longer than this are compared by their hash, so that whole documents aren't shuffled.
LONG_TEXT = 100

_PATTERNS = {
    "number_hits": is_number_text,
    "date_hits": is_date_text,
    "digit_hits": lambda v: v.rlike(r"(?U)\d"),
    "sep_hits": lambda v: v.rlike(r"[_\-]"),
    "code_hits": lambda v: v.rlike(rules.CODE_LIKE_PATTERN),
}


def _short_key(v):
    """A text, or the hash of a long one."""
    return F.when(F.length(v) > LONG_TEXT, F.sha2(v, 256)).otherwise(v)


def _told(v):
    """What patterns tell of a text, and its length."""
    return F.struct(F.length(v).alias("length_sum"), *(test(v).cast("int").alias(name) for name, test in _PATTERNS.items()))


def _column_counts(tables: dict[str, DataFrame], approx: bool) -> dict[tuple, dict]:
    """Per (table, column, raw|trimmed): non-null count, distinct count, pattern hits.

    Cells are grouped by value first (map-side combine collapses repeats), so texts are trimmed
    and tested once per distinct value.  Approximate mode does so with texts only, which repeat
    most and cost most to test; other values are never shuffled, their HyperLogLog sketches are merged.
    """
    v, names = F.col("v"), ["length_sum", *_PATTERNS]

    def plain_counts(cells: DataFrame, kind: str) -> DataFrame:
        if approx:
            return cells.groupBy("t", "i").agg(F.count("*").alias("n"), _sketch_distinct(F.xxhash64(kind)).alias("distinct"))
        return (cells.groupBy("t", "i", kind).agg(F.count("*").alias("n"))
                .groupBy("t", "i").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")))

    cells = {kind: found for kind in _VALUE_TYPES if (found := _cells(tables, kind)) is not None}
    strings = cells.pop("v", None)
    counts = union_all([plain_counts(found, kind) for kind, found in cells.items()])
    counts = counts.select("t", "i", F.lit(False).alias("is_trim"), "n", "distinct", *(F.lit(None).cast("long").alias(c) for c in names))

    if strings is None:
        return {(r["t"], r["i"], r["is_trim"]): r.asDict() for r in counts.collect()}

    # Long texts are trimmed and tested before their hash replaces them.
    def trimmed(text):
        return F.struct(_short_key(text).alias("v"), F.when(F.length(text) > LONG_TEXT, _told(text)).alias("told"))

    values = (strings.withColumn("text", F.when(F.length(v) > LONG_TEXT, trim_space(v)))
              .select("t", "i", _short_key(v).alias("v"), F.when(F.col("text").isNotNull(), trimmed(F.col("text"))).alias("long"))
              .groupBy("t", "i", "v", "long").agg(F.count("*").alias("n")))
    # All raw values of a column go into one row here; only trimmed texts are grouped once more.
    text = F.struct(F.lit(True).alias("is_trim"), F.coalesce(F.col("long.v"), trim_space(v)).alias("v"), F.col("long.told").alias("told"))
    raw = F.struct(F.lit(False).alias("is_trim"), F.lit(None).cast("string").alias("v"), F.lit(None).cast(_TOLD_TYPE).alias("told"))
    texts = (values.select("t", "i", "n", F.explode(F.array(raw, text)).alias("x"))
             .groupBy("t", "i", "x.is_trim", "x.v", "x.told").agg(F.sum("n").alias("n"), F.count("*").alias("raw_values")))
    told = F.when(F.col("is_trim"), F.coalesce("told", _told(v)))
    tested = texts.withColumn("told", told).groupBy("t", "i", "is_trim").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("is_trim"), 1).otherwise(F.col("raw_values"))).alias("distinct"),
        *(F.sum(F.col("told")[c] * F.col("n")).alias(c) for c in names))
    return {(r["t"], r["i"], r["is_trim"]): r.asDict() for r in counts.unionByName(tested).collect()}


_TOLD_TYPE = "struct<" + ", ".join(f"{c}: int" for c in ("length_sum", *_PATTERNS)) + ">"


def profile_columns(tables: dict[str, DataFrame], approx: bool = False,
                    rsd: float = HLL_RSE) -> list[ColumnInfo]:
    """Profile every column of every table in one Spark job; typed and roled."""
    by_key = _column_counts(tables, approx)
    infos = []
    for t, (name, df) in enumerate(tables.items()):
        fields = {f.name: f.dataType for f in df.schema.fields}
        marker = by_key.get((t, 0, False))
        n_rows = marker["n"] if marker else 0
        for i, c in enumerate(data_columns(df), start=1):
            raw = by_key.get((t, i, False))
            stats = {}
            if isinstance(fields[c], T.StringType):
                tr = by_key.get((t, i, True))
                stats = {k: (tr[k] if tr else 0) for k in
                         ("number_hits", "date_hits", "digit_hits", "sep_hits", "code_hits",
                          "length_sum")}
                stats["n_trim"] = tr["n"] if tr else 0
                stats["distinct_trim"] = tr["distinct"] if tr else 0
            infos.append(ColumnInfo(
                name, c, i, fields[c].simpleString(), fields[c], n_rows,
                raw["n"] if raw else 0, raw["distinct"] if raw else 0, stats))
    if approx:
        infos = _recount_near_cuts(tables, infos, rsd)
    for info in infos:
        info.semantic_type = semantic_type(info)
        info.role = role_of(info.semantic_type)
    return infos


def _recount_near_cuts(tables, infos, rsd):
    """Exact distinct counts for columns whose estimate lies near a uniqueness cut-off."""
    cuts = (rules.ID_DISTINCT_RATIO * 100, 95.0, rules.MEASURE_MAX_UNIQUE_PCT)
    margin = 3.0 + 100.0 * 8 * rsd
    near: dict[str, list[ColumnInfo]] = {}
    for info in infos:
        # Texts are counted exactly.
        if not info.is_string and any(abs(info.unique_pct - c) <= margin for c in cuts):
            near.setdefault(info.table_name, []).append(info)
    if near:
        exact = _column_counts({name: tables[name].select(*(col(i.column_name) for i in cols)) for name, cols in near.items()}, approx=False)
        for t, cols in enumerate(near.values()):
            for i, info in enumerate(cols, start=1):
                info.distinct = exact[t, i, False]["distinct"] if (t, i, False) in exact else 0
    return infos


def semantic_type(info: ColumnInfo) -> str:
    """The first matching rule of the eleven-type cascade."""
    name = info.column_name.lower()
    dt = info.spark_type
    if info.non_null == 0:
        return "unknown"
    if rules.ID_NAME_PART in name or name.endswith(rules.ID_NAME_SUFFIX):
        return "id"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if is_datetime_type(dt):
        return "datetime"
    if is_numeric_type(dt):
        if name_has_any(name, rules.PERCENT_NAME_PARTS):
            return "percentage"
        if name_has_any(name, rules.CURRENCY_NAME_PARTS):
            return "currency"
        return "numeric"
    number = info.share("number_hits") or 0.0
    date = info.share("date_hits") or 0.0
    if number > rules.NUMERIC_TEXT_SHARE:
        return "numeric_text"
    if date > rules.DATE_TEXT_SHARE:
        return "datetime_text"
    n = info.string_stats.get("n_trim") or 0
    if n:
        ratio = info.string_stats["distinct_trim"] / n
        mean_len = info.string_stats["length_sum"] / n
        looks_like_id = (
            info.share("digit_hits") > rules.ID_DIGIT_SHARE
            or info.share("sep_hits") > rules.ID_SEPARATOR_SHARE
            or info.share("code_hits") > rules.ID_CODE_SHARE
        )
        if ratio > rules.ID_DISTINCT_RATIO and mean_len < rules.ID_MAX_MEAN_LENGTH and looks_like_id:
            return "id"
        if mean_len > rules.TEXT_MIN_MEAN_LENGTH:
            return "text"
    return "categorical"


def role_of(semantic: str) -> str:
    if semantic in ("percentage", "currency", "numeric"):
        return "numeric"
    if semantic in ("datetime", "datetime_text"):
        return "datetime"
    if semantic == "id":
        return "id"
    return "categorical"


# ---------------------------------------------------------------- roles

@dataclass
class TableRoles:
    table_name: str
    columns: list[str]
    measures: list[str]
    dimensions: list[str]          # categorical role first, then id role
    dates: list[str]
    numeric_columns: list[str]     # numeric role on a numeric type
    rows: int


def table_roles(infos: list[ColumnInfo]) -> dict[str, TableRoles]:
    """Measures, dimensions and dates per table, from the column profile."""
    by_table: dict[str, list[ColumnInfo]] = {}
    for i in infos:
        by_table.setdefault(i.table_name, []).append(i)
    out = {}
    for name, cols in by_table.items():
        cols = sorted(cols, key=lambda i: i.position)
        numeric = [i for i in cols if i.role == "numeric" and i.is_numeric]
        candidates = [i for i in numeric
                      if not name_has_any(i.column_name, rules.NON_MEASURE_NAME_PARTS)]
        kept = [i for i in candidates
                if i.unique_pct <= rules.MEASURE_MAX_UNIQUE_PCT
                or name_has_any(i.column_name, rules.MEASURE_KEEP_NAME_PARTS)]
        if not kept:
            kept = candidates
        cat = [i.column_name for i in cols if i.role == "categorical"]
        ids = [i.column_name for i in cols if i.role == "id"]
        dims = [c for c in cat + ids if not c.lower().endswith("_id")]
        out[name] = TableRoles(
            table_name=name,
            columns=[i.column_name for i in cols],
            measures=[i.column_name for i in kept],
            dimensions=dims,
            dates=[i.column_name for i in cols if i.role == "datetime"],
            numeric_columns=[i.column_name for i in numeric],
            rows=cols[0].rows if cols else 0,
        )
    return out


# ---------------------------------------------------------------- frames

PROFILE_SCHEMA = ("table_name string, column_name string, position int, data_type string, "
                  "rows bigint, missing_pct double, unique_pct double")


def column_profile_frame(spark: SparkSession, infos: list[ColumnInfo]) -> DataFrame:
    rows = [(i.table_name, i.column_name, i.position, i.data_type, i.rows, i.missing_pct,
             i.unique_pct) for i in infos]
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def string_patterns_frame(spark: SparkSession, infos: list[ColumnInfo]) -> DataFrame:
    rows = []
    for i in infos:
        if not i.is_string:
            continue
        n = i.string_stats.get("n_trim") or 0
        s = i.string_stats
        rows.append((
            i.table_name, i.column_name, n,
            i.share("number_hits"), i.share("date_hits"), i.share("digit_hits"),
            i.share("sep_hits"), i.share("code_hits"),
            (s["length_sum"] / n) if n else None, (s["distinct_trim"] / n) if n else None,
        ))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, non_null bigint, number_share double, "
        "date_share double, digit_share double, separator_share double, code_share double, "
        "mean_length double, distinct_ratio double",
    )


def semantic_types_frame(spark: SparkSession, infos: list[ColumnInfo]) -> DataFrame:
    rows = [(i.table_name, i.column_name, i.semantic_type, i.role) for i in infos]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, semantic_type string, role string")


def column_roles_frame(spark: SparkSession, infos: list[ColumnInfo]) -> DataFrame:
    roles = table_roles(infos)
    rows = []
    for i in infos:
        r = roles[i.table_name]
        rows.append((i.table_name, i.column_name, i.position, i.column_name in r.measures,
                     i.column_name in r.dimensions, i.column_name in r.dates))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, is_measure boolean, "
              "is_dimension boolean, is_date boolean")


def primary_category_frame(spark: SparkSession, infos: list[ColumnInfo]) -> DataFrame:
    """Per table: the dimension with the fewest distinct values within 2..12."""
    roles = table_roles(infos)
    by_key = {(i.table_name, i.column_name): i for i in infos}
    rows = []
    for name, r in roles.items():
        dims = [c for c in r.columns if c in r.dimensions]
        best = primary_category(dims, {c: by_key[(name, c)].distinct for c in dims})
        rows.append((name, best, by_key[(name, best)].distinct if best else None))
    return spark.createDataFrame(rows, "table_name string, column_name string, distinct_values bigint")


def primary_category(dims: list[str], distinct: dict[str, int]) -> str | None:
    ok = [c for c in dims
          if rules.PRIMARY_CATEGORY_MIN_DISTINCT <= distinct[c] <= rules.PRIMARY_CATEGORY_MAX_DISTINCT]
    if ok:
        return min(ok, key=lambda c: (distinct[c], dims.index(c)))
    return dims[0] if dims else None


def table_score(r: TableRoles) -> float:
    return 3 * len(r.numeric_columns) + 2 * len(r.dates) + math.log(r.rows + 1)


def choose_primary(roles: dict[str, TableRoles]) -> str:
    names = list(roles)
    return max(names, key=lambda n: (table_score(roles[n]), -names.index(n)))


def _in_order(r: TableRoles, names: list[str]) -> list[str]:
    return [c for c in r.columns if c in names]


def dataset_profile_frame(spark: SparkSession, infos: list[ColumnInfo],
                          n_relationships: int) -> DataFrame:
    roles = table_roles(infos)
    primary = choose_primary(roles)
    no_links = len(roles) > 1 and n_relationships == 0
    rows = []
    for name, r in roles.items():
        rows.append((name, table_score(r), name == primary, _in_order(r, r.measures),
                     _in_order(r, r.dimensions), _in_order(r, r.dates), no_links,
                     name == primary and not r.numeric_columns))
    return spark.createDataFrame(
        rows, "table_name string, score double, is_primary boolean, measures array<string>, "
              "dimensions array<string>, dates array<string>, warn_no_links boolean, "
              "warn_no_measures boolean")


# ---------------------------------------------------------------- samples

#: Rows of a file that are counted together to find where a column's first values lie.
SAMPLE_BLOCK = 10_000


def _first_blocks(df: DataFrame, k: int) -> DataFrame:
    """Numbers of the few blocks of stored rows that hold the first k non-null values of any column."""
    cols = data_columns(df)
    place = col(rules.ORDER_COL)
    counts = (df.groupBy(place["file"].alias("file"), F.floor(place["row"] / SAMPLE_BLOCK).alias("block"))
              .agg(*(F.count(col(c)).alias(f"c{i}") for i, c in enumerate(cols))))
    cells = counts.select("file", "block", F.posexplode(F.array(*(f"c{i}" for i in range(len(cols))))).alias("i", "n")).where("n > 0")
    before = Window.partitionBy("i").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    return (cells.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("before") < k)
            .select("file", "block").distinct())


def column_samples(tables: dict[str, DataFrame], k: int = 3) -> DataFrame:
    """First k non-null values of each column in stored row order, as text.

    Values are counted by blocks of rows first, so that only the few blocks with the first values
    are sorted, whatever the size of the table.
    """
    frames = []
    for name, df in tables.items():
        cols = data_columns(df)
        if not cols:
            continue
        fields = {f.name: f.dataType for f in df.schema.fields}
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.lit(isinstance(fields[c], (T.DoubleType, T.FloatType))).alias("is_float"),
                     col(c).cast("string").alias("value"))
            for c in cols
        ])).alias("cell")
        blocks = _first_blocks(df, k).select(F.col("file").alias("__file"), F.col("block").alias("__block"))
        place = col(rules.ORDER_COL)
        is_first = place["file"].eqNullSafe(F.col("__file")) & (F.floor(place["row"] / SAMPLE_BLOCK) == F.col("__block"))
        frames.append(df.join(F.broadcast(blocks), is_first, "left_semi")
                      .select(F.lit(name).alias("table_name"), place.alias("ord"), cells).select("table_name", "ord", "cell.*"))
    cells = union_all(frames)
    w = Window.partitionBy("table_name", "column_name").orderBy("ord")
    firsts = (cells.where(F.col("value").isNotNull())
              .withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k))
    firsts = firsts.withColumn("value", _float_text(F.col("is_float"), F.col("value")))
    samples = (firsts.groupBy("table_name", "column_name")
               .agg(F.array_sort(F.collect_list(F.struct("rn", "value"))).alias("s"))
               .select("table_name", "column_name",
                       F.transform("s", lambda x: x["value"]).alias("samples")))
    names = []
    for name, df in tables.items():
        names += [(name, c, i) for i, c in enumerate(data_columns(df))]
    spark = cells.sparkSession
    all_cols = spark.createDataFrame(names, "table_name string, column_name string, pos int")
    return (all_cols.join(samples, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce("samples", F.array().cast("array<string>")).alias("samples")))


def _shortest_text(is_float, v):
    return repr(float(v)) if is_float and v is not None else v


@F.pandas_udf(T.StringType())
def _float_text(is_float, value):
    """Shortest round-trip text of a double, in plain notation where it is short."""
    return value.combine(is_float, lambda v, f: _shortest_text(f, v))
