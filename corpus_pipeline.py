"""From raw documents to token ids: drop toxic texts, copies and leaked test items, then encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE TARGET

SOURCE contains the tables ``documents``, ``labels`` and ``benchmark``. Every stage takes a session,
the previous stage's output, and SOURCE. All stages except the last preserve the input schema.
Null and blank texts are kept unless they are duplicates, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from bomcast.llm.decontamination import drop_contaminated
from bomcast.llm.exact_dedup import drop_exact_duplicates
from bomcast.llm.jaccard_join import drop_near_duplicates
from bomcast.llm.piece_lattice import PieceModel
from bomcast.llm.piece_sampling import sample_segmentations
from bomcast.llm.queries import table, train_toxicity_model
from bomcast.llm.toxicity import drop_toxic
from bomcast.session import build_session
from bomcast.sources.scratch import store


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over labelled examples."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs, keep="largest")


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or within a few edits."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample distinct segmentations per document, and check that each decodes to the input text."""
    return sample_segmentations(docs, PieceModel())


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("decontamination", decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each stage's output as Parquet in the shared directory."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder of Parquet tables, or catalog:DATABASE"
    )
    parser.add_argument("target", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
