"""Many uploaded text files that hold the same columns, combined into one table each."""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescout.sources import uploads as U


def combined_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed data rows with ``table_name``, the first file with the same columns, as their table.

    Files belong together if they have the same column names in any order.  Fields are put in the
    order of the first file by name.
    """
    loaded = files.where("status = 'loaded'").select("source_name", "names", F.sort_array("names").alias("layout"))
    first = loaded.groupBy("layout").agg(F.min(F.struct("source_name", "names")).alias("first"))
    homes = loaded.join(first, "layout").select(
        F.col("source_name").alias("file_name"), F.col("first.source_name").alias("home"), F.col("first.names").alias("columns"))
    parsed = U.text_rows(lines, files).withColumnsRenamed({"names": "own_names", "fields": "own_fields"})
    moved = F.transform("columns", lambda c: F.try_element_at("own_fields", F.array_position("own_names", c).cast("int")))
    return parsed.join(homes, "file_name").select(
        F.col("home").alias("table_name"), "file_name", F.col("columns").alias("names"), "row_no", moved.alias("fields"))


def combine_exports(lines: DataFrame, folder: str) -> DataFrame:
    """Write each combined table, with the ``source_file`` of every row, and describe its columns.

    Tables go to ``<folder>/<first file>``, its name escaped as in web addresses.  Types come from
    all values of a combined column; ``other_type_files`` counts the files that alone give another.
    """
    files = U.text_files(lines).cache()
    rows = U.split_by_table(combined_rows(lines, files))
    files.unpersist()
    cells = U.named_cells(rows, "file_name")
    together = U.column_types(cells)
    alone = U.column_types(cells.withColumns({"home": F.col("table_name"), "table_name": F.struct("table_name", "file_name")}))
    alone = alone.select(F.col("table_name.table_name").alias("table_name"), "column_no", F.col("inferred_type").alias("own_type"))
    sizes = (rows.groupBy("table_name", "file_name").agg(F.count("*").alias("n"))
             .groupBy("table_name").agg(F.count("*").alias("files"), F.sum("n").alias("rows")))
    told = (together.join(alone, ["table_name", "column_no"]).join(sizes, "table_name")
            .groupBy("table_name", "column_name", "column_no", "files", "rows", "non_null", "inferred_type")
            .agg(F.count_if(F.col("own_type") != F.col("inferred_type")).alias("other_type_files"))
            .withColumnsRenamed({"table_name": "first_file", "column_no": "position"})
            .withColumn("position", F.col("position").cast("int")))
    columns: dict[str, list] = {}
    for c in told.orderBy("first_file", "position").collect():
        columns.setdefault(c["first_file"], []).append(c)
    for first, found in columns.items():
        values = [U.typed(U.null_missing(F.get("fields", F.lit(c["position"] - 1))), c["inferred_type"]).alias(c["column_name"]) for c in found]
        source = "source_file"
        while source in {c["column_name"] for c in found}:
            source = f"_{source}"
        (rows.where(F.col("table_name") == first).select(F.col("file_name").alias(source), *values)
         .write.mode("overwrite").parquet(os.path.join(folder, quote(first, safe=""))))
    return lines.sparkSession.createDataFrame([c for cs in columns.values() for c in cs], told.schema)
