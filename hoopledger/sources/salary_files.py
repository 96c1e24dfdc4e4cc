"""Read salary deliveries: many small CSV files, each with its own column order.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Deliveries need per-file
headers and per-line validation, so they are parsed with built-in string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopledger.sources.files import escape_glob
from hoopledger.sources.layouts import SALARIES

# A field is either fully quoted (inner quotes doubled) or has no quotes. Possessive quantifiers keep matching linear.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def read_deliveries(spark: SparkSession, directory: str) -> DataFrame:
    """Return one row per CSV file in ``directory`` with its name, UTC modification time and contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(escape_glob(directory))
    )
    return files_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS delivered_at",
        "string(content) AS csv_text",
    )


def parse_salary_lines(deliveries_df: DataFrame) -> DataFrame:
    """Parse ``deliveries_df`` (``file_name, delivered_at, csv_text``) into one row per non-empty data line.

    ``status`` is ``bad_header`` unless the file's header has each salary column exactly once, ``malformed`` if the
    line has invalid quoting or a different field count than the header, and otherwise ``ok``. Only ``ok`` lines
    have values in the four cleaned salary columns. ``line`` is the raw text; the header is ``line_no`` 1.
    """
    split_df = deliveries_df.select(
        "file_name", "delivered_at", F.split("csv_text", r"\r?\n").alias("lines")
    )
    with_header_df = split_df.withColumn(
        "header", F.transform(_fields(F.get("lines", 0)), _unquote)
    )
    required_headers = [field.heading for field in SALARIES.fields]
    matched_headers = F.sort_array(
        F.filter("header", lambda header: header.isin(required_headers))
    )
    column_mapping = F.struct(
        F.size("header").alias("width"),
        *[
            F.array_position("header", field.heading).cast("int").alias(field.raw)
            for field in SALARIES.fields
        ],
    )
    mapped_df = with_header_df.withColumn(
        "binding",
        F.when(matched_headers == F.lit(sorted(required_headers)), column_mapping),
    )

    # Repartition before parsing to avoid skew, since one file may contain a large share of the lines.
    lines_df = (
        mapped_df.select(
            "file_name",
            "delivered_at",
            "binding",
            F.posexplode("lines").alias("position", "line"),
        )
        .filter((F.col("position") > 0) & (F.col("line") != ""))
        .repartition("file_name", "position")
        .withColumns(
            {"line_no": F.col("position") + 1, "fields": _fields(F.col("line"))}
        )
    )
    field_count_matches = F.array_size("fields") == F.col("binding.width")
    status = (
        F.when(F.col("binding").isNull(), "bad_header")
        .when(field_count_matches, "ok")
        .otherwise("malformed")
    )
    raw_values = {
        field.raw: F.when(
            field_count_matches, F.get("fields", F.col("binding")[field.raw] - 1)
        )
        for field in SALARIES.fields
    }
    unquoted_values = {
        name: F.nullif(_unquote(F.col(name)), F.lit("")) for name in raw_values
    }
    return (
        lines_df.withColumns({"status": status, **raw_values})
        .withColumns(unquoted_values)
        .select(
            "file_name",
            "line_no",
            "status",
            *SALARIES.typed_columns(),
            "delivered_at",
            "line",
        )
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is invalid."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(line.rlike(_WELL_FORMED_LINE), fields)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
