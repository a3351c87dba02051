"""Queries that run each operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<table>.parquet``. Queries that can be expressed in SQL have a DuckDB reference implementation in
``sql/``, which the tests compare against.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit, sha2

from subtally.llm.documents import doc_id, to_utf8_bytes
from subtally.llm.language import identify_languages, train_text_model
from subtally.llm.lexicon_training import is_held_out, learn_lexicon
from subtally.llm.lines import remove_repeated_lines
from subtally.llm.mixing import schedule_sources
from subtally.llm.near_duplicates import find_near_duplicates
from subtally.llm.pieces import encode_pieces, load_vocabulary
from subtally.llm.quality import evaluate_quality
from subtally.llm.sharding import ShardTree, assign_shards
from subtally.llm.similar_vectors import find_similar_vectors
from subtally.llm.substrings import remove_repeated_passages
from subtally.llm.toxicity import score_toxicity


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not held out for evaluation."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())


def get_duckdb_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query function."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their four-word shingles, keeping one per cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon learned from the training labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, learn_lexicon(docs, read_training_labels(spark, data_dir))
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "terms"
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page with a text model trained on the documents."""
    model = train_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards, and report its shard after adding a ninth."""
    tree = ShardTree.regular(regions=2, racks_each=2, shards_each=2)
    expanded_tree = tree.grown("region-0", "rack-0")
    manifest = read_table(spark, data_dir, "documents").select(
        doc_id(),
        (length(to_utf8_bytes()).cast("long") + 1).alias("size"),
        crc32(to_utf8_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(manifest, tree).withColumn(
        "grown_shard", expanded_tree.shard_of(doc_id())
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with a cosine similarity of at least 0.9, keeping one per cluster."""
    return find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def encoded_documents(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, and check that they decode back to its text."""
    return encode_pieces(
        read_table(spark, data_dir, "documents"), load_vocabulary(model)
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that are within one character or word edit of an earlier line."""
    docs = read_table(spark, data_dir, "documents").select(doc_id(), "text")
    return remove_repeated_lines(docs, max_word_edits=1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the norms for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in the most balanced source mix that keeps at least 80% of the corpus."""
    return schedule_sources(read_table(spark, data_dir, "documents"))


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that appear in earlier documents.

    Returns each document's total and removed word counts, and a digest of the remaining text.
    """
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(to_utf8_bytes("kept_text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)
