"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves the schema of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, struct

from ratingflow.llm.jaccard_join import drop_near_duplicates
from ratingflow.llm.kneser_ney import train_language_model
from ratingflow.llm.line_dedup import drop_common_lines
from ratingflow.llm.mixing import mix_sources
from ratingflow.llm.packing import pack_documents
from ratingflow.llm.perplexity import filter_by_perplexity, select_trusted_documents
from ratingflow.llm.queries import END_ID, MIX_CONFIG, PACKING_TOKENIZER, load_table
from ratingflow.llm.staging import stage, workspace
from ratingflow.llm.tokenizer import tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with high perplexity under a language model trained on the documents labelled good."""
    model = train_language_model(
        select_trusted_documents(docs, load_table(spark, sf_dir, "labels"))
    )
    return filter_by_perplexity(docs, model)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines found in ten or more documents, keeping the first occurrence, and recompute ``n_chars``."""
    texts = docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    cleaned = drop_common_lines(texts, keep_first=True)
    overrides = {"text": col("text"), "n_chars": char_length("text").cast("bigint")}
    return cleaned.select(
        *(overrides.get(name, col("rest")[name]).alias(name) for name in docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% similarity threshold)."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, including token ids, into sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output to shared storage."""
    *upstream_stages, (_, final_stage_fn) = STAGES
    docs = load_table(spark, sf_dir)
    with workspace(spark) as persist_result:
        for _, stage_fn in upstream_stages:
            docs = stage(stage_fn(spark, docs, sf_dir))
        return persist_result(final_stage_fn(spark, docs, sf_dir))
