"""Queries that run the corpus operators with production settings on a directory of ``<table>.parquet`` files.

Where an operator outputs text or token ids, the query returns their digests instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, crc32, length, lit, sha2

from ratingflow.llm.corpus import doc_id, text_bytes
from ratingflow.llm.host_rules import apply_host_rules
from ratingflow.llm.jaccard_join import link_near_duplicates
from ratingflow.llm.kneser_ney import train_language_model
from ratingflow.llm.line_dedup import drop_common_lines
from ratingflow.llm.mixing import MixConfig, cyclic_weights, plan_mix
from ratingflow.llm.packing import pack_documents
from ratingflow.llm.perplexity import classify_by_perplexity, select_trusted_documents
from ratingflow.llm.pivot_search import quantize, top_inner_products
from ratingflow.llm.repeated_spans import remove_repeated_spans
from ratingflow.llm.sharding import assign_shards, link_exact_duplicates
from ratingflow.llm.token_files import read_token_files, write_token_files
from ratingflow.llm.tokenizer import tokenizer_path
from ratingflow.sources.scratch import new_scratch_path

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
STORAGE_TOKENIZER = "byte_bpe_50k.json"
MIX_CONFIG = MixConfig(cyclic_weights([3, 1, 2]), budget_share=1.5, max_epochs=2)

_WORDS_SQL = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_SPACES_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NUMBERED_SQL = """numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text FROM documents)"""


def load_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once in the corpus, and summarize the result per document."""
    return remove_repeated_spans(load_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and ``kept`` flag, using a model trained on documents labelled good."""
    docs = load_table(spark, data_dir)
    model = train_language_model(
        select_trusted_documents(docs, load_table(spark, data_dir, "labels"))
    )
    return classify_by_perplexity(docs, model).drop("doc")


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether the document and its source pass the quality rules."""
    return apply_host_rules(load_table(spark, data_dir))


def exact_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for each embedding whose id is a multiple of 50."""
    vectors = quantize(load_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("id") % 50 == 0), vectors, k=5)


EXACT_NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))
    SELECT q.vec_id AS query_id,
           row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.v, c.v) DESC, c.vec_id)::INT AS rank,
           c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0 QUALIFY rank <= 5"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return the position of each document chunk."""
    chunks = pack_documents(
        load_table(spark, data_dir), tokenizer_path(PACKING_TOKENIZER), END_ID
    )
    ids_crc32 = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 80%.
    """
    return link_near_duplicates(load_table(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE {_NUMBERED_SQL},
    words AS (SELECT n, doc_id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS w FROM numbered),
    sets AS (
        SELECT n, doc_id, list_distinct(
            [array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2)) IF len(w) > 0]) AS s
        FROM words),
    shingles AS (SELECT n, len(s) AS size, unnest(s) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.n, b.n AS other FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.n <> b.n
        GROUP BY a.n, b.n, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reach AS (SELECT n, doc_id FROM numbered UNION SELECT other, doc_id FROM reach JOIN links USING (n))
    SELECT doc_id, len(s) AS n_shingles, (SELECT min(doc_id) FROM reach WHERE reach.n = sets.n) AS component_id,
           (SELECT count(*) FROM links WHERE links.n = sets.n) AS n_links
    FROM sets"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    return plan_mix(load_table(spark, data_dir), MIX_CONFIG)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as range-coded token ids, read it back, and return each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        load_table(spark, data_dir), path, tokenizer_path(STORAGE_TOKENIZER), END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and summarize the result per document."""
    cleaned = drop_common_lines(load_table(spark, data_dir).select("doc_id", "text"))
    return cleaned.select(
        doc_id(), "n_lines", "n_dropped", sha2(text_bytes(), 256).alias("kept_sha256")
    )


COMMON_LINE_REMOVAL_SQL = f"""
    WITH {_NUMBERED_SQL},
    split AS (SELECT n, doc_id, string_split(text, chr(10)) AS parts FROM numbered),
    lines AS (SELECT n, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
    keyed AS (SELECT *, {_LOWER_SQL.format(f"trim(line, {_SPACES_SQL})")} AS key FROM lines),
    common AS (SELECT key, true AS dropped FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT n) >= 10)
    SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), '')) AS kept_sha256
    FROM keyed LEFT JOIN common USING (key) GROUP BY n, doc_id"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 equal-length shards, co-locating exact duplicates where they fit."""
    docs = load_table(spark, data_dir)
    strategy = "rows"
    assigned = assign_shards(
        docs,
        link_exact_duplicates(docs),
        40,
        strategy,
        carry=[crc32(text_bytes()).alias("text_crc32")],
    )
    # Only a key-based strategy can determine a document's shard after the shard count increases.
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assigned.select(
        "doc_id",
        "size",
        "text_crc32",
        lit(strategy).alias("law"),
        "shard",
        "slot",
        grown_shard,
    )
