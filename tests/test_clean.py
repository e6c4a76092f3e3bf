from tablescout.functions.quantiles import column_modes
from tablescout.sources.tables import with_order


def test_mode_breaks_ties_by_smallest_value(spark):
    df = with_order(spark.createDataFrame([("b",), ("b",), ("a",), ("a",), (None,)], "x string"))
    assert column_modes(df, ["x"]) == {"x": "a"}
