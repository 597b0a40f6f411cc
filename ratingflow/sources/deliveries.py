"""Read directories of delivered review files as one ``(file_name, csv_text)`` row per file.

Deliveries consist of many small files, so reads are parallelized by file. For a single large export,
use ``RAW_REVIEWS.read`` instead.
"""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, sha2, url_decode

from ratingflow.sources.files import Location
from ratingflow.sources.scratch import new_scratch_path


def _with_file_names(text_df: DataFrame) -> DataFrame:
    """Select each file's name and contents, decoding Spark's percent-encoding of the name."""
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return text_df.select(file_name.alias("file_name"), col("value").alias("csv_text"))


def read_deliveries(
    spark: SparkSession, source_dir: str, with_empty: bool = False
) -> DataFrame:
    """Batch-read the files in a directory. Spark skips empty files, so ``with_empty`` adds them from a listing."""
    files = _with_file_names(spark.read.text(source_dir, wholetext=True))
    file_sizes = Location(spark, source_dir).file_sizes() if with_empty else {}
    empty_files = [(name, "") for name, size in file_sizes.items() if size == 0]
    return (
        files.union(spark.createDataFrame(empty_files, files.schema))
        if empty_files
        else files
    )


def read_deliveries_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Read a directory as a stream, processing each file once."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).option(
        "maxFileAge", "36500d"
    )
    return _with_file_names(reader.text(source_dir, wholetext=True))


def _unpacked_name() -> Column:
    """Hash the archived file name so it is valid on any file system, regardless of its length or characters."""
    return concat(sha2("file_name", 256), lit(".csv"))


def unpack_deliveries(archive: DataFrame) -> tuple[str, int]:
    """Extract archived ``(file_name, csv_text)`` rows to files and return the new directory and file count.

    Executors write each file under a hidden name and then rename it, so task retries are idempotent
    and streams never read a partial file. Use ``restore_archived_names`` to recover the original file names.
    """
    output_dir = new_scratch_path(archive.sparkSession, "deliveries")
    uri = re.sub(
        "^s3[an]:", "s3:", Location(archive.sparkSession, output_dir).qualified_uri()
    )
    file_system, root = fs.FileSystem.from_uri(uri)
    file_system.create_dir(root)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, text in zip(batch["name"], batch["csv_text"]):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                file_system.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    files = archive.select(_unpacked_name().alias("name"), "csv_text")
    return output_dir, files.mapInArrow(write_files, "name string").count()


def restore_archived_names(files: DataFrame, archive: DataFrame) -> DataFrame:
    """Replace the hashed file names from ``unpack_deliveries`` with the original names in the archive."""
    name_mapping = archive.select(_unpacked_name().alias("unpacked"), "file_name")
    return (
        files.withColumnRenamed("file_name", "unpacked")
        .join(name_mapping, "unpacked")
        .select(*files.columns)
    )
