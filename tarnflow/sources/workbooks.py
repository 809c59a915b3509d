"""The landing folder of workbooks as Spark DataFrames.

Input is a DataFrame with the binary-file schema (path, modificationTime,
length, content), as ``spark.read.format("binaryFile")`` (or its streaming
form) lists a folder. Files are chosen by name, then each selected workbook is
parsed inside a Spark task by :func:`tarnflow.functions.xlsx.read_cells`,
files spread over tasks by path. Everything after the parse (header names,
missing values, alignment by column name, types, JSON) is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnflow.functions.xlsx import read_cells
from tarnflow.session import materialize

LANDING_FOLDER = "file:/landing/footpaths/"

# Cell texts read as missing values (the spreadsheet reader's default list).
MISSING_TEXTS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

CELL_SCHEMA = "path string, sheet_row int, position int, kind string, value string"


def list_workbooks(files: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    """One row per file: whether it is a workbook to read, and why not.
    Selected files lie directly in ``folder``, end in ``.xlsx`` (exact case)
    and start with neither ``.`` nor ``~$``; names starting with ``_`` are read."""
    folder = folder if folder.endswith("/") else folder + "/"
    path = F.col("path")
    rest = F.when(path.startswith(folder), F.expr(f"substring(path, {len(folder) + 1})"))
    name = F.regexp_extract(path, r"([^/]*)$", 1)
    reason = (
        F.when(rest.isNull() | rest.contains("/"), F.lit("subfolder"))
        .when(~name.endswith(".xlsx"), F.lit("extension"))
        .when(name.startswith("."), F.lit("hidden"))
        .when(name.startswith("~$"), F.lit("lock_file"))
        .otherwise(F.lit("read"))
    )
    return files.select("path", (reason == "read").alias("selected"), reason.alias("reason"))


def selected_files(files: DataFrame, folder: str = LANDING_FOLDER) -> DataFrame:
    chosen = list_workbooks(files, folder).where("selected").select("path")
    return files.join(chosen, "path", "left_semi")


# Cells per Arrow batch handed back to Spark: a large sheet streams out in
# bounded pieces instead of one block.
CELLS_PER_BATCH = 100_000
_CELL_COLUMNS = ["path", "sheet_row", "position", "kind", "value"]


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = []
            for r, c, k, v in read_cells(bytes(content)):
                rows.append((path, r, c, k, v))
                if len(rows) >= CELLS_PER_BATCH:
                    yield pd.DataFrame(rows, columns=_CELL_COLUMNS)
                    rows = []
            if rows:
                yield pd.DataFrame(rows, columns=_CELL_COLUMNS)


def raw_cells(files: DataFrame, spread: bool = True) -> DataFrame:
    """Every stored cell of each file's first sheet (header row included). A
    file that is not a readable workbook fails the job. With ``spread`` every
    file gets a task of its own."""
    src = files.select("path", "content")
    if spread:
        src = src.repartitionByRange(max(1, files.select("path").distinct().count()), "path")
    return src.mapInPandas(_parse, CELL_SCHEMA)


def parsed_cells(files: DataFrame) -> DataFrame:
    """:func:`raw_cells`, parsed once and written under the session's shared
    checkpoint folder: header naming, data cells and the combined rows all
    read it, and the Python parse is the costly step."""
    return materialize(raw_cells(files), "workbook-cells")


def is_missing(kind: Column, value: Column) -> Column:
    return value.isNull() | (value == "") | ((kind == "text") & value.isin(*MISSING_TEXTS))


def headers(cells: DataFrame) -> DataFrame:
    """Per file and existing column: position, raw header (null when blank)
    and the column name used downstream (blank: ``Unnamed: <position>``;
    repeats further right: ``name.1``, ``name.2``, skipping names that another
    column of the file has)."""
    head = cells.where(F.col("sheet_row") == 1).select(
        "path", "position", F.when(~is_missing(F.lit("header"), F.col("value")), F.col("value")).alias("header")
    )
    head = head.where(F.col("header").isNotNull())
    filled = (
        cells.where((F.col("sheet_row") >= 2) & ~is_missing(F.col("kind"), F.col("value")))
        .select("path", "position")
        .distinct()
    )
    cols = head.join(filled, ["path", "position"], "full_outer")
    base = F.coalesce(F.col("header"), F.concat(F.lit("Unnamed: "), F.col("position").cast("string")))
    w = Window.partitionBy("path", "_base").orderBy("position")
    nth = F.row_number().over(w) - 1
    named = cols.withColumn("_base", base).withColumns(
        {"_nth": nth, "_taken": F.collect_set("_base").over(Window.partitionBy("path"))})
    numbered = F.transform(
        F.sequence(F.lit(1), F.col("_nth") + F.size("_taken")), lambda n: F.concat(F.col("_base"), F.lit("."), n.cast("string")))
    free = F.filter(numbered, lambda name: ~F.array_contains("_taken", name))
    named = named.withColumn("column_name", F.when(F.col("_nth") == 0, F.col("_base")).otherwise(F.get(free, F.col("_nth") - 1)))
    return named.select("path", "position", "header", "column_name")


def cells(files: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """One row per non-missing data cell (sheet rows 2 and below) with its
    column name: path, sheet_row, position, column_name, kind, value.
    ``raw`` may pass cells already parsed by :func:`parsed_cells`."""
    raw = parsed_cells(files) if raw is None else raw
    data = raw.where((F.col("sheet_row") >= 2) & ~is_missing(F.col("kind"), F.col("value")))
    names = headers(raw)
    return data.join(names.select("path", "position", "column_name"), ["path", "position"])


def column_types(cells_df: DataFrame) -> DataFrame:
    """One SQL type per combined column: BIGINT when every cell is an integer
    number, DOUBLE when all are numbers and one is not whole, else STRING."""
    integral = (F.col("kind") == "number") & F.col("value").rlike(r"^-?[0-9]+$")
    agg = cells_df.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("non_missing"),
        F.bool_and(F.col("kind") == "number").alias("_num"),
        F.bool_and(integral).alias("_int"),
    )
    t = F.when(F.col("_int"), F.lit("BIGINT")).when(F.col("_num"), F.lit("DOUBLE")).otherwise(F.lit("STRING"))
    return agg.select("column_name", t.alias("sql_type"), F.col("non_missing").cast("bigint"))


def column_names(cells_df: DataFrame) -> list[str]:
    """The combined column names, in first-seen order by path and position.
    The list is small (one entry per distinct header), so it is collected to
    lay out the combined rows."""
    firsts = cells_df.groupBy("column_name").agg(F.min(F.struct("path", "position")).alias("_f"))
    return [r.column_name for r in firsts.orderBy("_f").collect()]


def drop_columns(names: Sequence[str], drop: Sequence[str], strict: bool = True) -> list[str]:
    """Remove ``drop`` from ``names``; with ``strict`` every dropped name must exist."""
    missing = [d for d in drop if d not in names]
    if strict and missing:
        raise KeyError(f"columns not found: {missing}")
    return [n for n in names if n not in drop]


def _cell_json(kind: Column, value: Column) -> Column:
    return (
        F.when(kind == "number", F.parse_json(value))
        .when(kind == "boolean", F.parse_json(value))
        .otherwise(value.cast("variant"))
    )


def combined_rows(cells_df: DataFrame, names: Sequence[str], all_names: Sequence[str] | None = None) -> DataFrame:
    """One row per sheet row holding a non-missing cell: path, sheet_row and
    ``value``, a JSON object over ``names`` (missing cells as null, numbers as
    numbers, text as strings). The pivot runs over ``all_names`` (default
    ``names``), so a row whose only cells are in a dropped column is kept."""
    pivot_names = list(all_names if all_names is not None else names)
    wide = cells_df.groupBy("path", "sheet_row").pivot("column_name", pivot_names).agg(
        F.first(_cell_json(F.col("kind"), F.col("value")))
    )
    obj = F.create_map(*[x for n in names for x in (F.lit(n), F.col(f"`{n}`"))])
    return wide.select("path", "sheet_row", F.to_json(obj).alias("value"))


def wide_rows(cells_df: DataFrame, names: Sequence[str], all_names: Sequence[str] | None = None) -> DataFrame:
    """The combined rows as a table: path, sheet_row and one STRING column per
    name in ``names`` holding the cell text (numbers in shortest decimal form,
    missing cells null). The pivot runs over ``all_names`` (default ``names``)
    so rows whose only cells are in a dropped column are kept."""
    pivot_names = list(all_names if all_names is not None else names)
    wide = cells_df.groupBy("path", "sheet_row").pivot("column_name", pivot_names).agg(F.first("value"))
    return wide.select("path", "sheet_row", *[F.col(f"`{n}`").alias(n) for n in names])


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """List a landing folder with Spark's binary-file source (not recursive)."""
    return spark.read.format("binaryFile").load(folder)
