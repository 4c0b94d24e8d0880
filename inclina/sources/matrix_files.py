"""CSV I/O for labelled square matrices, with a header row and row names in the first column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    min_by,
    nanvl,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from inclina.functions.literals import constant_array, constant_dataframe
from inclina.operators.correlation import LabelledMatrix
from inclina.operators.crosses import OPERATIONS
from inclina.sources.deliveries import NUMBER_RULE, parse_headers, parse_records


def write_matrix(matrix: LabelledMatrix, path: str) -> None:
    """Write a matrix as CSV at full precision, leaving undefined cells empty.

    The new directory ``path`` contains a single part file. Its size depends only on the number of
    columns, not the number of users.
    """
    if any(set(name) & set(',"\r\n') for name in matrix.names):
        raise ValueError(
            "Column names in a matrix file cannot hold commas, quotes or line breaks"
        )
    spark = matrix.rows.sparkSession
    header_df = constant_dataframe(
        spark, [(0, ",".join(["", *matrix.names]))], "place long, line string"
    )
    rows_df = matrix.rows.select(
        array_position(constant_array(matrix.names, "string"), col("name")),
        concat_ws(",", "name", array_join(col("cells").cast("array<string>"), ",", "")),
    )
    header_df.union(rows_df).repartition(1).sortWithinPartitions("place").select(
        "line"
    ).write.text(path)


def read_matrix(spark: SparkSession, path: str) -> LabelledMatrix:
    """Read a matrix file, converting empty and NaN cells to null."""
    lines_df = spark.read.text(path).filter(col("value") != "")
    header = lines_df.first().value
    names = header.split(",")[1:]
    cells = transform(
        F.slice("fields", 2, len(names)),
        lambda text: nanvl(when(text != "", text).cast("double"), lit(None)),
    )
    rows_df = lines_df.filter(col("value") != header).select(
        split("value", ",").alias("fields")
    )
    return LabelledMatrix(
        names, rows_df.select(col("fields")[0].alias("name"), cells.alias("cells"))
    )


def parse_cross_correlations(lines_df: DataFrame) -> DataFrame:
    """Parse matrix lines into ``(file_name, cross_name, corr_left, corr_right, corr_flag)``.

    Column and row names are matched exactly within each file, using the first occurrence of any
    duplicate. A feature cross is a column such as ``V2_V10_sub`` or ``V9_EVT_LBL_len``. Its
    correlations with its parent features come from their rows, and its correlation with the flag
    from its own row. Lines with the wrong field count are skipped, and missing, non-numeric or
    non-finite cells are null. Rows are not exploded; only three cells are read per cross.
    """
    columns_df = (
        parse_headers(lines_df, ",")
        .select(
            "file_name",
            size("header").alias("width"),
            posexplode("header").alias("at", "name"),
        )
        .filter("at > 0")
        .repartition("file_name")
        .groupBy("file_name", "width", "name")
        .agg(F.min("at").alias("at"))
    )
    name = col("name")
    flag_index = F.max(when(col("name") == "FLAG", col("at")))
    crosses_df = columns_df.withColumn(
        "flag_at", flag_index.over(Window.partitionBy("file_name"))
    ).filter(name.startswith("V") & name.contains("_"))
    right_feature = regexp_extract(
        name, rf"(?s)_(.*?)(?:_(?:{'|'.join(OPERATIONS)}))?\z", 1
    )
    cell_lookups = {
        "corr_left": (substring_index(name, "_", 1), "at"),
        "corr_right": (right_feature, "at"),
        "corr_flag": (name, "flag_at"),
    }
    lookup_structs = (
        struct(
            lit(role).alias("role"),
            row_name.alias("row_name"),
            col(index_col).alias("place"),
        )
        for role, (row_name, index_col) in cell_lookups.items()
    )
    rows_df = (
        parse_records(lines_df, ",")
        .groupBy(
            "file_name",
            size("fields").alias("width"),
            get("fields", 0).alias("row_name"),
        )
        .agg(min_by(array_join("fields", ","), "line_no").alias("line"))
        .withColumn("fields", split("line", ","))
    )
    return (
        crosses_df.select(
            "file_name",
            "width",
            name.alias("cross_name"),
            inline(array(*lookup_structs)),
        )
        .join(rows_df, ["file_name", "width", "row_name"], "left")
        .withColumn("text", get("fields", "place"))
        .withColumn("value", expr(NUMBER_RULE.value("text")))
        .groupBy("file_name", "cross_name")
        .agg(
            *(
                F.max(when(col("role") == role, col("value"))).alias(role)
                for role in cell_lookups
            )
        )
    )
