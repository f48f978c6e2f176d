"""Readers for CSV, JSON array and text files that track each record's position.

Every reader adds ``record_no``, the 1-based position across all files in path order, and
``file_date``, the last date in the file's path or else its modification date. Merges use the
position to keep the last record for each key.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.json_text import as_json_text, as_plain_text, json_object
from hireloom.operators.frames import union_all, with_column_evaluated_once
from hireloom.operators.sequences import SlicedWindow, lead, exclusive_running_sum
from hireloom.session import checkpoint, materialize
from hireloom.sources.storage import to_reader_path

Paths = str | list[str]

# Broadcast the split metadata (one small row per file split) up to this many splits, about 120 TB of input.
MAX_BROADCAST_SPLITS = 1_000_000
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
NOT_AN_ARRAY = "is not one valid JSON array of objects"

# Matches a CSV line whose quoted fields are all closed and contain no carriage return.
_FIELD = r'(?:(?:"[^"\r]*+")++|(?!")[^,\r]*+)'
_WHOLE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\r?\z"


class UnreadableSource(ValueError):
    """Raised when an entire source file is unreadable, as opposed to containing some invalid records."""


def read_lines(
    spark: SparkSession,
    path: Paths,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read text files as one ``line_text`` row per line. Columns added by ``parse`` are computed only once."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("value").alias("line_text"), *_provenance_columns()
    )
    return _assign_record_numbers(parse(lines) if parse else lines)


def read_json_arrays(
    spark: SparkSession,
    path: Paths,
    text_fields: Sequence[str],
    json_fields: Sequence[str] = (),
) -> DataFrame:
    """Read files that each contain one JSON array, returning one row per object. Unlisted fields are ignored.

    Missing ``text_fields`` are null. ``json_fields`` may have any JSON type and are returned as JSON
    strings, or 'null' if missing. Files are split across tasks, so they can be any size.
    """
    text = F.col("text")
    is_first = F.col("_offset") == 0
    is_last = F.col("is_last")
    first_body = F.when(is_first, F.regexp_extract(text, r"(?s)\A\s*\[(.*)", 1))
    trimmed = F.coalesce(
        first_body, F.when(is_last, text), F.regexp_extract(text, r"(?s)\A\s*,(.*)", 1)
    )
    segments = with_column_evaluated_once(
        _split_json_objects(spark, path), "body", trimmed
    )
    body = F.col("body")
    parsed_object = F.when(~is_last, json_object(body, [*text_fields, *json_fields]))
    is_array_end = (
        is_last & body.rlike(r"\A\s*\]\s*\}\z") & ~F.col("file_ends_in_brace")
    )
    parse_error = F.raise_error(
        F.concat(F.lit("<<"), "_file", F.lit(f">> {NOT_AN_ARRAY}"))
    )
    objects = F.when(is_array_end, F.array()).otherwise(
        F.array(F.coalesce(parsed_object, parse_error))
    )
    provenance = ["_file", F.lit(0).alias("_split"), "_modified", "_offset"]
    records = segments.select(*provenance, F.inline(objects))
    field_columns = [as_plain_text(F.col(name)).alias(name) for name in text_fields]
    field_columns += [as_json_text(F.col(name)).alias(name) for name in json_fields]
    try:
        return _assign_record_numbers(records.select(*field_columns, *provenance))
    except (Py4JJavaError, PySparkException) as error:
        if error_match := re.search(f"<<(.*?)>> {NOT_AN_ARRAY}", str(error)):
            raise UnreadableSource(f"{error_match[1]} {NOT_AN_ARRAY}.") from None
        raise


def _split_json_objects(spark: SparkSession, path: Paths) -> DataFrame:
    """Split files after each top-level object into ``text`` segments numbered by ``_offset``.

    Spark's multi-line reader can't split a file and ignores anything after the first value, so files
    are read in chunks delimited by closing braces. A running count of quotes identifies the braces
    outside strings, and the running brace depth identifies those that close a top-level object.
    A closing brace is also appended to each file's last segment.
    """
    chunks = spark.read.text(path, lineSep="}", recursiveFileLookup=True).select(
        F.concat("value", F.lit("}")).alias("piece"),
        F.col("_metadata.file_size").alias("size"),
        *_provenance_columns(),
    )

    def count_char(character: str, text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))

    def count_net_open_braces(text: Column) -> Column:
        braces = F.regexp_replace(text, '(?:"[^"]*+"?|[^"{}]++)++', "")
        return 2 * count_char("{", braces) - F.octet_length(braces)

    # Precompute each chunk's depth change for both start states (outside and inside a string),
    # so the running sums only need to add numbers.
    unescaped = F.col("unescaped")
    chunk_metrics = {
        "bytes": F.octet_length("piece"),
        "own_quotes": count_char('"', unescaped),
        "from_outside": count_net_open_braces(unescaped),
        "from_inside": count_net_open_braces(F.concat(F.lit('"'), unescaped)),
    }
    chunks = chunks.withColumn(
        "unescaped", F.regexp_replace("piece", r"\\.", "")
    ).withColumns(chunk_metrics)
    depth_delta = F.when(F.col("quotes") % 2 == 1, F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    windowed = (
        SlicedWindow.of(
            materialize(chunks.drop("unescaped")), ["_file"], ["_split", "_offset"]
        )
        .add(
            quotes=exclusive_running_sum(F.col("own_quotes")),
            start=exclusive_running_sum(F.col("bytes")),
        )
        .add(depth=exclusive_running_sum(depth_delta))
        .add(
            number=exclusive_running_sum(
                (F.col("depth") + depth_delta == 0).cast("int")
            ),
            next_start=lead("start"),
        )
    )
    # The reader strips the byte order mark, and a compressed file's size doesn't reflect its text length.
    remaining_bytes = F.col("size") - F.col("start") - F.col("bytes")
    is_eof = remaining_bytes.isin(0, len(BYTE_ORDER_MARK.encode())) & ~F.col(
        "_file"
    ).rlike(r"\.(gz|bz2|zst|deflate)\z")
    return windowed.rows.groupBy(
        "_file", "_modified", F.col("number").alias("_offset")
    ).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("start", "piece")))["piece"], ""
        ).alias("text"),
        F.bool_or(F.isnull("next_start")).alias("is_last"),
        F.bool_or(is_eof & F.isnull("next_start")).alias("file_ends_in_brace"),
    )


def read_csv(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read ``fields`` from UTF-8 CSV files as strings, resolving columns by each file's header.

    Spark applies a schema by position, so files are grouped by header and each group gets its own
    schema. Other columns are ignored. Empty fields become empty strings, and fields missing from a
    short record become null. Large files are split across tasks unless quoted fields contain line breaks.
    """
    layout_dfs = [
        _read_csv_layout(spark, *layout, files, fields)
        for layout, files in _group_csv_files_by_layout(spark, path).items()
    ]
    if not layout_dfs:
        placeholder_df = spark.read.text(path).select(
            *[F.col("value").alias(name) for name in fields], *_provenance_columns()
        )
        layout_dfs = [placeholder_df.limit(0)]
    return _assign_record_numbers(union_all(layout_dfs))


def _group_csv_files_by_layout(
    spark: SparkSession, path: str
) -> dict[tuple[str, bool], list[str]]:
    """Group non-empty files by header and by whether they have multiline records. Collects one row per file."""
    line = F.col("value")
    file_layouts = (
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        .select(line, *_provenance_columns())
        .withColumn("is_cut", line.contains('"') & ~line.rlike(_WHOLE_RECORD))
        .where((F.col("_split") == 0) | F.col("is_cut"))
        .groupBy("_file")
        .agg(F.min_by(line, F.struct("_split", "_offset")), F.bool_or("is_cut"))
    )
    files_by_layout = defaultdict(list)
    for file, header, is_multiline in file_layouts.collect():
        files_by_layout[header, is_multiline].append(to_reader_path(file))
    return files_by_layout


def _read_csv_layout(
    spark: SparkSession,
    header: str,
    is_multiline: bool,
    files: list[str],
    fields: Sequence[str],
) -> DataFrame:
    header_names = next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]))
    positions = {name: index for index, name in enumerate(header_names)}
    if missing := [name for name in fields if name not in positions]:
        raise UnreadableSource(
            f"The header of {files[0]} lacks the required column(s): {', '.join(missing)}."
        )

    columns = [f"_c{index}" for index in range(len(header_names))]
    reader = spark.read.schema(
        ", ".join(f"{name} string" for name in [*columns, "_uneven"])
    )
    reader = reader.options(
        header=True,
        escape='"',
        multiLine=is_multiline,
        columnNameOfCorruptRecord="_uneven",
    )
    # Any other character here, such as the default NUL, would no longer be read literally in quoted fields.
    reader = reader.option("charToEscapeQuoteEscaping", '"')
    if is_multiline:
        # An explicit line separator stops the parser from normalizing line breaks inside quotes.
        reader = reader.option("lineSep", "\r\n" if header.endswith("\r") else "\n")

    # The parser reads both empty and missing fields as null. Tell them apart with the corrupt record
    # column, which holds the raw text of records with the wrong field count, provided all columns are read.
    delimiter_count = F.regexp_count(
        F.regexp_replace("_uneven", '"[^"]*"', ""), F.lit(",")
    )
    last_non_null_index = F.greatest(
        F.lit(0),
        *[
            F.when(F.col(column).isNotNull(), index)
            for index, column in enumerate(columns)
        ],
    )
    last_present_index = F.when(F.col("_uneven").isNull(), len(columns)).otherwise(
        F.greatest(delimiter_count, last_non_null_index)
    )

    def extract_field(name: str) -> Column:
        index = positions[name]
        return F.coalesce(
            columns[index], F.when(last_present_index >= index, "")
        ).alias(name)

    return reader.csv(files).select(*map(extract_field, fields), *_provenance_columns())


def _provenance_columns() -> list[Column]:
    """Return each row's source file metadata columns. ``_offset`` is consecutive within a split."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.monotonically_increasing_id().alias("_offset"),
    ]


def _assign_record_numbers(df: DataFrame) -> DataFrame:
    """Derive ``record_no`` and ``file_date`` from ``_provenance_columns`` without sorting or shuffling the records.

    The scan is checkpointed, so files are parsed once and offsets are stable. An existing
    ``record_no`` column is preserved.
    """
    records = checkpoint(df)
    splits = records.groupBy("_file", "_split").agg(
        F.min("_offset").alias("_first"),
        F.count("*").alias("_size"),
        F.max("_modified").alias("_modified"),
    )
    preceding_count = F.sum("_size").over(Window.orderBy("_file", "_split")) - F.col(
        "_size"
    )
    date_in_path = F.regexp_extract("_file", r".*(\d{4}-\d\d-\d\d)", 1).try_cast("date")
    splits = splits.select(
        "_file",
        "_split",
        (preceding_count - F.col("_first") + 1).alias("_shift"),
        F.coalesce(date_in_path, F.to_date("_modified")).alias("file_date"),
    )
    splits = checkpoint(splits)
    if splits.count() <= MAX_BROADCAST_SPLITS:
        splits = F.broadcast(splits)

    fields = [
        name
        for name in records.columns
        if not name.startswith("_") and name != "record_no"
    ]
    record_no = (
        F.col("record_no")
        if "record_no" in records.columns
        else F.col("_offset") + F.col("_shift")
    )
    joined = records.join(splits, ["_file", "_split"])
    return joined.select(
        record_no.cast("bigint").alias("record_no"), "file_date", *fields
    )
