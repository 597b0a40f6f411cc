"""Document schema and join key helpers shared by the corpus operators.

A corpus has an integer ``doc_id`` and a string ``text``. Every row is a document, even if its id is null or
duplicated, and null text is treated as empty. Results are joined back to their rows on a composite key of
the id and a hash of the text, so rows are treated as the same document only if both match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, xxhash64

from ratingflow.operators.skew import repartition_small_input

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def doc_key() -> Column:
    return (
        struct(doc_id(), xxhash64("text").alias("text_hash"))
        .cast(KEY_TYPE)
        .alias("doc")
    )


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary").alias("text")


def null_safe_key(column: str) -> Column:
    """Build a null-safe join key from a column such as source, host or language."""
    return coalesce(concat(lit("="), col(column).cast("string")), lit(""))


def to_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each document's key and bytes as ``(doc, text, *extra_cols)``, with enough partitions to use all cores."""
    return repartition_small_input(
        docs.select(doc_key(), text_bytes(), *extra_cols), "doc"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(doc, row)``, nesting the input columns in a struct to avoid name collisions with operator columns."""
    return docs.select(doc_key(), struct("*").alias("row"))


def hint_shuffle_hash(results: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for narrow results, which grow with the corpus and so must not be broadcast.

    Using them as the build side also avoids sorting the texts they are joined to.
    """
    return results.hint("shuffle_hash")


def filter_by_doc_keys(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in the ``doc`` column of ``doc_keys``, preserving all columns."""
    return (
        to_keyed_rows(docs)
        .join(hint_shuffle_hash(doc_keys.select("doc")), "doc", "left_semi")
        .select("row.*")
    )
