"""The analyst spreadsheet export of enriched orders, read as text.

Every field is kept as text on read and typed later by ``prepare_orders``; text formats
never infer types, so a junk cell can never fail the scan or flip a column's type.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskframe.functions.text import field_names


def _first_lines(spark: SparkSession, files: list[str]) -> dict[str, str | None]:
    """The first line with text of every file, all found in one pass over the lines."""
    lines = spark.read.text(files).where(F.trim("value") != "").select(
        "value", F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"),
    )
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("line"))
    # Metadata hold the path in its encoded form, readers take the plain one.
    listed = spark.read.format("binaryFile").load(files).select("path", F.col("_metadata.file_path").alias("file"))
    return {r.path: r.line for r in listed.join(first, "file", "left").orderBy("path").collect()}


def csv_files(spark: SparkSession, files: list[str], multi_line: bool = True) -> list[tuple[str, DataFrame]]:
    """CSV files with header rows as text tables, one for each layout, with its first file.

    Spark matches CSV columns by place, so files are read together only if their header rows
    agree."""
    options = {"header": "true", "multiLine": str(multi_line).lower(), "escape": '"'}
    layouts: dict[tuple[str, ...], list[str]] = defaultdict(list)
    same_line: dict[str | None, list[str]] = defaultdict(list)
    for file, line in _first_lines(spark, files).items():
        same_line[line].append(file)
    for own in same_line.values():
        header = spark.read.options(header="true", escape='"').csv(own[0]).columns
        layouts[tuple(field_names(header))] += own
    parts = []
    for names, own in layouts.items():
        schema = StructType()
        for name in names:
            schema.add(name, StringType())
        parts.append((own[0], spark.read.options(**options).schema(schema).csv(own)))
    return parts


def load_order_sheet(spark: SparkSession, path: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Loads the export from Parquet, CSV (with header rows) or JSON lines.

    CSV and JSON values all arrive as strings; Parquet keeps its stored types and
    ``prepare_orders`` coerces whatever is text. The files of a folder may differ in their
    columns and column order; extra columns pass through. Turn ``multi_line`` off for CSV
    without line breaks inside cells: large files are then split among tasks.
    """
    fmt = fmt.lower()
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        files = [r.path for r in spark.read.format("binaryFile").load(path).select("path").orderBy("path").collect()]
        df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [x for _, x in csv_files(spark, files, multi_line)])
    elif fmt == "json":
        df = spark.read.option("primitivesAsString", "true").json(path)
    else:
        raise ValueError(f"unsupported export format: {fmt!r} (use parquet, csv or json)")
    return df.toDF(*field_names(df.columns))
