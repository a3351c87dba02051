"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from subtally.llm.documents import pack_rows, unpack_rows
from subtally.llm.lexicon_training import learn_lexicon
from subtally.llm.lines import remove_repeated_lines
from subtally.llm.mixing import mix_sources
from subtally.llm.near_duplicates import drop_near_duplicates
from subtally.llm.pieces import encode_pieces, load_vocabulary
from subtally.llm.queries import read_table, read_training_labels
from subtally.llm.tasks import workspace
from subtally.llm.toxicity import drop_toxic
from subtally.storage.scratch import release


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, learn_lexicon(docs, read_training_labels(spark, sf_dir)))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that become blank as a result.

    ``n_chars`` is recomputed for modified documents. Documents with no removed lines, including
    empty ones, pass through unchanged.
    """
    deduped_df = remove_repeated_lines(
        pack_rows(docs, col("doc_id"), col("text")), max_word_edits=1
    )
    has_removed_lines = size("removed_lines") > 0
    n_chars = when(has_removed_lines, length("text")).otherwise(col("row.n_chars"))
    filtered_df = deduped_df.where(~has_removed_lines | col("text").rlike(r"\S"))
    return unpack_rows(filtered_df, {"text": col("text"), "n_chars": n_chars})


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the earliest in each group."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downsampling the largest until balanced or 80% of blocks remain."""
    return mix_sources(docs, share=0.8)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token ids."""
    return encode_pieces(docs, load_vocabulary())


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("mixing", balance_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor
    only recomputes part of one stage. A checkpoint is released once the next one is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_index, (name, stage) in enumerate(STAGES):
        with workspace(spark) as checkpoint:
            previous_docs, docs = docs, checkpoint(stage(spark, docs, sf_dir), name)
        if stage_index:
            release(previous_docs)
    return docs
