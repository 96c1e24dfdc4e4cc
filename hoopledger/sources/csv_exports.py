"""Readers for the four CSV exports, with columns resolved by header name."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hoopledger.sources import files
from hoopledger.sources.frames import create_local_df
from hoopledger.sources.layouts import LAYOUTS, ROW_INDEX, Layout

# Quotes inside quoted fields are escaped by doubling, per RFC 4180; Spark's default escape character is a backslash.
CSV_DIALECT = {"header": True, "escape": '"'}

# An export's index column either has the same name as in a raw table or is an unnamed first column.
_INDEX_HEADINGS = (ROW_INDEX, "_c0")
# Rows with an unparseable index get the lowest priority during deduplication.
_MAX_ROW_INDEX = 2**63 - 1


def read_csv(
    spark: SparkSession, path: str, infer_types: bool = False, **options
) -> DataFrame:
    """Read a CSV file or directory with headers. Columns are strings unless ``infer_types`` adds an inference pass."""
    return spark.read.options(**(CSV_DIALECT | options), inferSchema=infer_types).csv(
        path
    )


def find_export(spark: SparkSession, raw_dir: str, layout: Layout) -> str:
    """Return the path of the single file or part-file directory in ``raw_dir`` that matches the layout's pattern."""
    names = [
        name
        for name in files.list_names(spark, raw_dir)
        if not name.startswith((".", "_"))
    ]
    matches = [
        name for name in names if fnmatchcase(name.lower(), layout.file_pattern.lower())
    ]
    if not matches:
        raise FileNotFoundError(f"No export like {layout.file_pattern!r} in {raw_dir}.")
    if len(matches) > 1:
        raise ValueError(
            f"Several exports like {layout.file_pattern!r} in {raw_dir}: {matches}."
        )
    return f"{raw_dir}/{matches[0]}"


def resolve_reader_options(
    layout: Layout, options: Mapping[str, object]
) -> dict[str, object]:
    """The reader options of one export. ``player_salaries.multiLine`` overrides ``multiLine`` for that one alone."""
    options_by_dataset = {"": {}} | {
        known_layout.dataset: {} for known_layout in LAYOUTS
    }
    for key, value in options.items():
        dataset, _, option_name = key.rpartition(".")
        if dataset not in options_by_dataset:
            raise ValueError(f"The CSV option {key!r} names no dataset.")
        options_by_dataset[dataset][option_name] = value
    return options_by_dataset[""] | options_by_dataset[layout.dataset]


def read_export(spark: SparkSession, path: str, layout: Layout, **options) -> DataFrame:
    """Read an export as a raw table with ``row_idx`` and the layout's columns as strings. Other columns are dropped.

    Columns are matched by export header or raw name, in any order. ``options`` are passed to Spark's CSV reader;
    set ``multiLine=True`` only if fields contain line breaks, since it prevents splitting files across tasks.
    """
    escaped_path = files.escape_glob(path)
    csv_df = read_csv(spark, escaped_path, **options)
    columns = csv_df.columns
    file_names = sorted(map(basename, csv_df.inputFiles()))
    if not columns:
        fields_ddl = ", ".join(f"{field.raw} string" for field in layout.fields)
        return create_local_df(spark, [], f"{ROW_INDEX} bigint, {fields_ddl}")

    header_by_field = {
        field: next((h for h in (field.heading, field.raw) if h in columns), None)
        for field in layout.fields
    }
    if missing_columns := [
        field.heading for field, header in header_by_field.items() if header is None
    ]:
        raise ValueError(f"{path} lacks the required columns {missing_columns}.")

    if len(file_names) > 1:
        # Use the exact header names, including blank ones, so Spark rejects any part file with a mismatched header.
        header_schema = StructType(
            [
                StructField(re.sub(r"\A_c\d+\Z", "", name), StringType())
                for name in columns
            ]
        )
        reader = spark.read.schema(header_schema).options(
            **(CSV_DIALECT | options), enforceSchema=False
        )
        csv_df = reader.csv(escaped_path).toDF(*columns)
    raw_columns = [
        F.col(f"`{header}`").alias(field.raw)
        for field, header in header_by_field.items()
    ]
    return _with_row_index(csv_df, file_names).select(ROW_INDEX, *raw_columns)


def _with_row_index(df: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Add a row index from the export's index column, falling back to each row's position in the input files."""
    for header in _INDEX_HEADINGS:
        if header in df.columns:
            return df.withColumn(
                ROW_INDEX,
                F.coalesce(F.col(header).try_cast("bigint"), F.lit(_MAX_ROW_INDEX)),
            )
    # Split the 63-bit index range evenly across files. With a million files, this allows 9 TB per file.
    file_offsets = [
        (name, file_index * (_MAX_ROW_INDEX // len(file_names)))
        for file_index, name in enumerate(file_names)
    ]
    # The ID's low 33 bits hold the row number within a task, and a block always has fewer rows than bytes.
    position = (
        F.col("_metadata.file_block_start") + F.monotonically_increasing_id() % 2**33
    )
    with_position_df = df.withColumns(
        {"_part": F.col("_metadata.file_name"), "_position": position}
    )
    with_offset_df = with_position_df.join(
        create_local_df(df.sparkSession, file_offsets, "_part string, _start bigint"),
        "_part",
        "left",
    )
    return with_offset_df.withColumn(ROW_INDEX, F.col("_start") + F.col("_position"))
