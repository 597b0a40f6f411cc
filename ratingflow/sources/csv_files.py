"""Read CSV files with a header using an explicit schema, and write them losslessly.

Spark reads a multiline CSV file in a single task, since a task starting mid-file cannot tell whether it is inside
a quoted field. Here, a first pass evaluates both cases for every split. A window over each file's results then
resolves each split's actual starting quote state, so all splits can assemble their lines into records in parallel.
"""

import csv
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    endswith,
    get,
    lag,
    last,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from ratingflow.functions import csv_text
from ratingflow.functions.text import parse_export_id
from ratingflow.kernels.quotes import group_by_split, ends_inside_quotes
from ratingflow.operators.skew import fits_broadcast
from ratingflow.sources.scratch import materialize

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"

# Maximum number of bytes that a record may extend into the next split.
_MAX_SPLIT_OVERRUN_BYTES = 1 << 20

_SPLIT_KEYS = ["file", "start"]

_SPLIT_METADATA_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "start": pa.int64(),
        "first": pa.binary(),
        "ends": pa.list_(pa.bool_()),
        "overhang": pa.binary(),
        "closed": pa.bool_(),
    }
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    headers: Mapping[str, str] | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read a CSV file or directory. Without a schema, fall back to Spark's built-in reader and schema inference.

    Columns are matched by header name, so the files may have extra columns and any column order.
    ``headers`` maps schema column names to CSV header names where they differ. Empty strings and
    values that cannot be cast become null.

    With ``multiline``, quoted fields may contain line breaks. Otherwise, every line is a record.
    """
    if schema is None:
        return spark.read.options(
            **_DIALECT, multiLine=multiline, enforceSchema=False
        ).csv(path, inferSchema=True)
    required_columns = [
        (headers or {}).get(field.name, field.name).lower() for field in schema
    ]
    raw_headers, records = _read_records(spark, path, multiline)
    parsed_headers = {
        tuple(next(csv.reader([header.decode(errors="replace").lower()])))
        for header in raw_headers
    } or {tuple(required_columns)}
    if len(parsed_headers) > 1 or not set(required_columns) <= set(min(parsed_headers)):
        raise ValueError(
            f"The files in {path} must share one header with the columns {required_columns}, but have {parsed_headers}"
        )
    text_columns = [
        csv_text.unquote(get("fields", min(parsed_headers).index(name)))
        for name in required_columns
    ]
    fields_df = records.select(
        csv_text.fields(col("record").cast("string")).alias("fields")
    )
    return fields_df.select(*map(_cast_to_field, text_columns, schema))


def write_csv(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write a DataFrame to a new directory of CSV files that round-trip through ``read_csv``."""
    df.withColumnsRenamed(dict(headers or {})).write.options(
        **_DIALECT, quoteAll=True
    ).csv(path)


def _cast_to_field(text: Column, field: StructField) -> Column:
    return (
        parse_export_id(text)
        if field.dataType == LongType()
        else text.try_cast(field.dataType)
    ).alias(field.name)


def _read_records(
    spark: SparkSession, path: str, multiline: bool
) -> tuple[set[bytes], DataFrame]:
    """Return the distinct headers (each file's first non-empty line) and one ``record`` per non-empty data row."""
    # Pin the partition count so both passes see the same splits, even if executors are added or removed.
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    lines = spark.read.text(path, lineSep="\n" if multiline else None).select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        col("value").cast("binary").alias("line"),
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each split's first non-empty line, final quote state for both start states, and prior record overrun."""
        for (file, start), chunks in group_by_split(batches):
            first_line = None
            in_quotes = np.array([False, True])
            overrun = b""
            is_closed = False
            for chunk in chunks:
                first_line = first_line or next(
                    filter(None, (line.as_py().removesuffix(b"\r") for line in chunk)),
                    None,
                )
                quote_states = ends_inside_quotes(chunk, in_quotes) & multiline
                if not is_closed and len(overrun) <= _MAX_SPLIT_OVERRUN_BYTES:
                    is_closed = not quote_states[1].all()
                    overrun = b"\n".join(
                        [
                            overrun,
                            *chunk[
                                : quote_states[1].argmin() + 1 if is_closed else None
                            ].to_pylist(),
                        ]
                    )
                in_quotes = quote_states[:, -1]
            overrun = (
                overrun if start and len(overrun) <= _MAX_SPLIT_OVERRUN_BYTES else None
            )
            yield pa.record_batch(
                [[file], [start], [first_line], [in_quotes], [overrun], [is_closed]],
                schema=_SPLIT_METADATA_SCHEMA,
            )

    split_plans = _with_split_start_state(
        materialize(
            lines.mapInArrow(scan_splits, from_arrow_schema(_SPLIT_METADATA_SCHEMA))
        )
    )
    headers, unclosed_quote_offset = split_plans.agg(
        collect_set(when(col("header"), col("first"))),
        F.min(when(col("quoted") & col("overhang").isNull(), col("start"))),
    ).first()
    if unclosed_quote_offset is not None:
        raise ValueError(
            f"A quote in {path} stays open for too long after byte {unclosed_quote_offset}."
        )

    def assemble_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_non_empty_records(
            split_key: tuple[int, int], records: pa.Array, is_open: bool = False
        ) -> pa.RecordBatch:
            records = records.filter(
                pc.invert(pc.is_in(records, pa.array([b"", b"\r"])))
            )
            metadata_columns = [
                np.full(len(records), value) for value in (*split_key, is_open)
            ]
            return pa.record_batch(
                [*metadata_columns, records], [*_SPLIT_KEYS, "open", "record"]
            )

        for (*split_key, in_quotes, skip_header), chunks in group_by_split(
            batches, "quoted", "header"
        ):
            pending_lines = []
            skip_overrun = int(in_quotes)
            skip_header = int(skip_header)
            for chunk in chunks:
                (quote_states,) = (
                    ends_inside_quotes(chunk, np.array([in_quotes])) & multiline
                )
                chunk = pa.concat_arrays([*pending_lines, chunk])
                in_quotes = quote_states[-1]
                offsets = np.append(
                    0,
                    np.flatnonzero(~quote_states) + 1 + len(chunk) - len(quote_states),
                )
                pending_lines = [chunk[offsets[-1] :]]
                if len(offsets) > 1:
                    records = batch_non_empty_records(
                        split_key,
                        pc.binary_join(pa.ListArray.from_arrays(offsets, chunk), b"\n")[
                            skip_overrun:
                        ],
                    )
                    yield records[skip_header:]
                    skip_overrun = 0
                    skip_header = int(skip_header and not len(records))
            if in_quotes and not skip_overrun:
                yield batch_non_empty_records(
                    split_key,
                    pa.array([b"\n".join(pending_lines[0].to_pylist())]),
                    is_open=True,
                )

    split_records = _join_split_plans(lines, split_plans).mapInArrow(
        assemble_records, "file bigint, start bigint, open boolean, record binary"
    )
    continuations = split_plans.where("quoted").groupBy(
        "file", col("owner").alias("start"), lit(True).alias("open")
    )
    overruns = array_sort(collect_list(struct("start", "overhang")))["overhang"]
    continuations = materialize(
        continuations.agg(
            aggregate(overruns, lit(b""), lambda acc, x: concat(acc, x)).alias("rest")
        )
    )
    full_record = concat("record", coalesce("rest", lit(b"")))
    trimmed_record = substring(
        full_record,
        1,
        length(full_record) - endswith(full_record, lit(b"\r")).cast("int"),
    )
    return set(map(bytes, headers)), split_records.join(
        continuations, [*_SPLIT_KEYS, "open"], "left"
    ).select(trimmed_record.alias("record"))


def _with_split_start_state(splits: DataFrame) -> DataFrame:
    """Add columns describing the parser state at the start of each split.

    ``quoted`` is true if the split starts inside quotes, and ``header`` is true if no earlier split has the header.
    For a split that starts mid-record, ``owner`` is the offset of the split where that record began.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    running_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    # A split preserves the quote state, inverts it, or resets it regardless of the start state.
    end_if_unquoted = col("ends")[0]
    end_if_quoted = col("ends")[1]
    splits = splits.withColumn(
        "flipped",
        count_if(end_if_unquoted & ~end_if_quoted).over(running_window) % 2 == 1,
    )
    last_reset_state = last(
        when(end_if_unquoted == end_if_quoted, end_if_unquoted != col("flipped")), True
    ).over(preceding_window)
    splits = splits.withColumn(
        "quoted",
        coalesce(last_reset_state, lit(False))
        != lag("flipped", 1, False).over(file_window),
    )
    owner_offset = F.max(when(col("closed") | ~col("quoted"), col("start"))).over(
        preceding_window
    )
    return splits.withColumns(
        {"header": count("first").over(preceding_window) == 0, "owner": owner_offset}
    )


def _join_split_plans(lines: DataFrame, split_plans: DataFrame) -> DataFrame:
    """Join lines to their split's start state, keeping each split's lines contiguous and in order."""
    start_states = materialize(split_plans.select(*_SPLIT_KEYS, "quoted", "header"))
    if fits_broadcast(start_states):
        return lines.join(broadcast(start_states), _SPLIT_KEYS, "left")
    indexed_lines = lines.withColumn("number", monotonically_increasing_id())
    return (
        indexed_lines.join(start_states, _SPLIT_KEYS, "left")
        .repartition(*_SPLIT_KEYS)
        .sortWithinPartitions(*_SPLIT_KEYS, "number")
    )
