from pyspark.sql import functions as F
from tablescout.operators import profile as P
from tablescout.sources.tables import with_order


def _infos(spark, rows, schema, name="t"):
    return P.profile_columns({name: with_order(spark.createDataFrame(rows, schema))})


def test_real_estate_types_and_measures(spark):
    infos = _infos(spark, [(1001, 1200, 8, "Residential"), (1002, 1800, 9, "Commercial"),
                           (1003, 1600, 10, "Residential")],
                   "property_id long, revenue long, occupied_units long, property_type string")
    types = {i.column_name: i.semantic_type for i in infos}
    assert types == {"property_id": "id", "revenue": "currency", "occupied_units": "numeric",
                     "property_type": "categorical"}
    roles = P.table_roles(infos)["t"]
    assert roles.measures == ["revenue", "occupied_units"]
    assert roles.dimensions == ["property_type"]


def test_number_text_needs_more_than_eighty_percent(spark):
    infos = _infos(spark, [("$1,200",), ("5%",), ("12",), ("-3.5",), ("abc",)], "amount_text string")
    assert infos[0].semantic_type != "numeric_text"
    infos = _infos(spark, [(None,)], "user_id string")
    assert infos[0].semantic_type == "unknown"


def test_paid_amount_is_an_id_by_substring(spark):
    infos = _infos(spark, [(1.0,), (2.0,)], "paid_amount double")
    assert infos[0].semantic_type == "id"


def test_primary_category_prefers_fewest_values_in_range():
    assert P.primary_category(["a", "b", "c"], {"a": 40, "b": 5, "c": 3}) == "c"
    assert P.primary_category(["a", "b"], {"a": 40, "b": 1}) == "a"
    assert P.primary_category([], {}) is None


def test_samples_follow_stored_order(spark):
    df = with_order(spark.createDataFrame([(None, 1.5), ("b", None), ("c", 1e7), ("d", 2.0)],
                                          "s string, x double").coalesce(1))
    got = {r["column_name"]: r["samples"] for r in P.column_samples({"t": df}).collect()}
    assert got["s"] == ["b", "c", "d"]
    assert got["x"] == ["1.5", "10000000.0", "2.0"]


def test_each_cell_is_grouped_once_and_texts_are_trimmed_after_that(spark):
    long = "word " * 30
    rows = [(1, " a"), (2, "a"), (3, "a "), (4, long), (5, long + " "), (6, " " * 150 + "a"), (7, None)]
    df = spark.createDataFrame(rows, "id long, label string")
    assert P._cells({"t": df}).count() == 7 * 3 - 1  # a marker and two columns, without the null
    for approx in (False, True):
        label = P.profile_columns({"t": df}, approx=approx)[1]
        assert (label.rows, label.non_null, label.distinct) == (7, 6, 6)
        assert (label.string_stats["n_trim"], label.string_stats["distinct_trim"]) == (6, 2)
        assert label.string_stats["length_sum"] == 4 + 2 * 149


def test_only_blocks_with_first_values_are_sorted_for_samples(spark):
    rows = spark.range(100_000).coalesce(1).select("id", F.when(F.col("id") >= 55_000, F.col("id")).alias("late"), F.lit(None).cast("long").alias("never"))
    df = with_order(rows)
    assert sorted(r["block"] for r in P._first_blocks(df, 3).collect()) == [0, 5]
    got = {r["column_name"]: r["samples"] for r in P.column_samples({"t": df}).collect()}
    assert got == {"id": ["0", "1", "2"], "late": ["55000", "55001", "55002"], "never": []}


def test_wide_tables_are_counted_a_few_columns_at_a_time(spark):
    df = spark.range(10).select(*(F.col("id").alias(f"c{i}") for i in range(9)))
    assert P._cells({"t": df})._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 3
    assert [i.distinct for i in P.profile_columns({"t": df})] == [10] * 9


def test_approximate_profile_counts_texts_exactly(spark):
    df = spark.range(150_000).select(F.concat(F.lit("name "), "id").alias("label"))
    assert P.profile_columns({"t": df}, approx=True)[0].distinct == 150_000


def test_values_of_a_kind_are_grouped_without_columns_for_other_kinds(spark):
    df = spark.sql("select 1L a, 1.5D b, true c, timestamp_ntz'2024-01-01 00:00:00' d, 'x' e union all select 1L, null, false, null, 'x '")
    cells = {kind: P._cells({"t": df}, kind) for kind in ("whole", "real", "other", "time", "v")}
    assert {kind: (found.columns, found.count()) for kind, found in cells.items()} == {
        kind: (["t", "i", kind], n) for kind, n in (("whole", 4), ("real", 1), ("other", 2), ("time", 1), ("v", 2))}
    assert [(i.non_null, i.distinct) for i in P.profile_columns({"t": df})] == [(2, 1), (1, 1), (2, 2), (1, 1), (2, 2)]
