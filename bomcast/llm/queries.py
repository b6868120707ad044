"""Queries that run each operator on a full table, given a SparkSession and a table directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from bomcast.llm.chat_examples import expand_conversations
from bomcast.llm.decontamination import find_test_items, mark_contaminated
from bomcast.llm.exact_dedup import mark_exact_duplicates
from bomcast.llm.html_extraction import extract_main_text, fit_labeller
from bomcast.llm.jaccard_join import find_similar_components
from bomcast.llm.language_id import identify_languages, fit_language_profiles
from bomcast.llm.piece_lattice import PieceModel
from bomcast.llm.piece_sampling import sample_segmentations
from bomcast.llm.sentence_spans import remove_duplicate_spans
from bomcast.llm.token_counts import count_tokens
from bomcast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from bomcast.llm.vocabularies import load_wordpiece_vocabulary
from bomcast.sources.readers import read_table, table_location


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from a directory of Parquet tables or a ``catalog:`` database."""
    return read_table(spark, table_location(source, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for fold membership by CRC-32 of doc_id. Null ids are in every fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, dropping menus, ads, notices and comments."""
    pages = table(spark, sf_dir, "pages")
    return extract_main_text(pages, fit_labeller(pages))


def token_counts(
    spark: SparkSession, sf_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the WordPiece tokens in each document, for budgeting a training mix."""
    return count_tokens(
        table(spark, sf_dir, "documents"), load_wordpiece_vocabulary(vocabulary)
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on all but the ``held_out`` 25%."""
    documents = table(spark, sf_dir, "documents")
    held_out = in_fold(2, 4)
    languages = identify_languages(
        documents, fit_language_profiles(documents.filter(~held_out))
    )
    return languages.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "distance"
    )


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages from each document that occur earlier in the corpus."""
    return remove_duplicate_spans(table(spark, sf_dir, "documents"))


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, holding out 20% of the labels for testing."""
    labels = table(spark, sf_dir, "labels").filter(~in_fold(0, 5))
    return fit_toxicity(table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score and explain each document's toxicity. Training excludes ``held_out`` labels."""
    scores = score_toxicity(
        table(spark, sf_dir, "documents"), train_toxicity_model(spark, sf_dir)
    )
    return scores.select("doc_id", in_fold(0, 5).alias("held_out"), *scores.columns[1:])


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to connected components, linked by shingle Jaccard similarity >= 75%."""
    return find_similar_components(table(spark, sf_dir, "documents")).drop("text_hash")


def reply_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one training example per assistant turn, with the preceding turns and a loss mask."""
    return expand_conversations(table(spark, sf_dir, "conversations"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the exact duplicate with the largest id."""
    return mark_exact_duplicates(
        table(spark, sf_dir, "documents"), keep="largest"
    ).drop("text_hash")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Annotate each document with the benchmark items it contains."""
    documents = table(spark, sf_dir, "documents")
    matches = find_test_items(documents, table(spark, sf_dir, "benchmark"))
    return mark_contaminated(documents, matches)


def sampled_encodings(
    spark: SparkSession, sf_dir: str, model: str | None = None
) -> DataFrame:
    """Sample distinct encodings of each document, with a round-trip decoding check."""
    return sample_segmentations(table(spark, sf_dir, "documents"), PieceModel(model))
