"""Delimited text and JSON records read into typed DataFrames."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermocline.functions.text import csv_cells, is_decimal, is_whole_number, without_cr
from thermocline.sources.landing import read_lines


def skip_preamble(lines: DataFrame, n: int) -> DataFrame:
    """Drop the first ``n`` lines of every file (lines carry ``file_path, line_no``)."""
    return lines.where(F.col("line_no") > n)


def csv_column_names(cells: list[str]) -> list[str]:
    """Names as Spark's CSV reader gives them: blank -> ``_c<i>``, repeats -> name + position."""
    names = [c if c and c.strip() else f"_c{i}" for i, c in enumerate(cells)]
    lowered = [n.lower() for n in names]
    return [f"{n}{i}" if lowered.count(n.lower()) > 1 else n for i, n in enumerate(names)]


def _col(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def infer_types(df: DataFrame) -> DataFrame:
    """Cast string columns to int or double when every non-empty value allows it.

    One aggregate counts, per column, the values that fail each cast.
    """
    cols = [c for c, t in df.dtypes if t == "string"]
    if not cols:
        return df
    checks = []
    for c in cols:
        present = _col(c).isNotNull() & (F.trim(_col(c)) != "")
        checks.append(F.count_if(present & F.trim(_col(c)).try_cast("int").isNull()))
        checks.append(F.count_if(present & F.trim(_col(c)).try_cast("double").isNull()))
    counts = list(df.agg(*checks).first())
    fails = {c: (counts[2 * i], counts[2 * i + 1]) for i, c in enumerate(cols)}
    out = []
    for c, _ in df.dtypes:
        if c in fails and fails[c][0] == 0:
            out.append(F.trim(_col(c)).try_cast("int").alias(c))
        elif c in fails and fails[c][1] == 0:
            out.append(F.trim(_col(c)).try_cast("double").alias(c))
        else:
            out.append(_col(c))
    return df.select(*out)


def read_csv(spark: SparkSession, path: str, skip: int = 0, sep: str = ",", comment: str | None = None,
             schema: StructType | str | None = None, infer: bool = True) -> DataFrame:
    """Delimited text with a header line, after skipping ``skip`` lines of every file.

    Without a skip the native CSV reader is used.  With one, lines are read
    numbered per file (no file is gathered into one task), the first kept
    line of each file is its header, and the rest is parsed with
    ``from_csv``; all files must share the header.  Types come from
    ``schema``, else from one aggregate over the parsed strings.
    """
    if skip == 0:
        reader = spark.read.option("header", "true").option("sep", sep)
        if comment:
            reader = reader.option("comment", comment)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", str(infer).lower())
        return reader.csv(path)
    lines = skip_preamble(read_lines(spark, path), skip).withColumn("line", without_cr(F.col("line")))
    if comment:
        lines = lines.where(~F.col("line").startswith(comment))
    lines = lines.where(F.col("line") != "")
    first = lines.groupBy("file_path").agg(F.min("line_no").alias("header_no"))
    marked = lines.join(first, on="file_path")
    headers = [r["line"] for r in marked.where(F.col("line_no") == F.col("header_no")).select("line").distinct().collect()]
    if len(headers) > 1:
        raise ValueError(f"files under {path} do not share one header: {headers[:3]}")
    if not headers:
        return spark.createDataFrame([], "value string")
    names = csv_column_names(next(csv.reader(headers, delimiter=sep)))
    ddl = schema if isinstance(schema, str) else (
        schema.simpleString()[7:-1] if schema is not None else ", ".join(f"`{n.replace('`', '``')}` string" for n in names))
    body = marked.where(F.col("line_no") > F.col("header_no"))
    parsed = body.select(F.from_csv("line", ddl, {"sep": sep}).alias("r")).select("r.*")
    return infer_types(parsed) if schema is None and infer else parsed


def csv_column_report(lines: DataFrame, skip: int) -> DataFrame:
    """What every column of many CSV files holds, each file read by its own header.

    ``lines`` has ``source_file``, ``line_no`` and ``line``; the header follows the
    first ``skip`` lines and every later line that isn't empty is a record.  Returns
    per header cell its ``position``, ``name`` (``_c<position>`` if blank), ``type``,
    the file's ``records`` and the ``empty_cells`` (absent, empty or white space).
    The type is integer or double if all other cells are such numbers, else string.
    """
    parsed = lines.where((F.col("line_no") == skip + 1) | ((F.col("line_no") > skip + 1) & (without_cr(F.col("line")) != ""))) \
        .select("source_file", "line_no", csv_cells(F.col("line")).alias("cells"))
    headers = parsed.where(F.col("line_no") == skip + 1).select("source_file", F.col("cells").alias("names"))
    records = parsed.where(F.col("line_no") > skip + 1).join(headers, "source_file")
    cells = records.select("source_file", F.posexplode(F.transform("names", lambda _, i: F.get(F.col("cells"), i))).alias("position", "cell"))
    cell = F.regexp_replace("cell", r"^\s+|\s+$", "")
    filled = F.coalesce(cell != "", F.lit(False))
    counts = cells.select("source_file", "position", filled.alias("filled"), is_whole_number(cell).alias("whole"),
                          (is_decimal(cell) | F.coalesce(cell == "NaN", F.lit(False))).alias("number"))
    counts = counts.groupBy("source_file", "position").agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(c).alias(c) for c in ("filled", "whole", "number")])
    kind = F.when(F.coalesce("filled", F.lit(0)) == 0, "string").when(F.col("whole") == F.col("filled"), "integer") \
        .when(F.col("number") == F.col("filled"), "double").otherwise("string")
    named = headers.select("source_file", F.posexplode("names").alias("position", "name")).join(counts, ["source_file", "position"], "left")
    return named.select(
        "source_file", "position", F.when(F.trim("name") == "", F.concat(F.lit("_c"), "position")).otherwise(F.col("name")).alias("name"),
        kind.alias("type"), F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("records") - F.col("filled"), F.lit(0)).cast("bigint").alias("empty_cells"))


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """JSON records (one per line) read with a declared schema into a typed table."""
    return spark.read.schema(schema).json(path)
