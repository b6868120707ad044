"""End-to-end pipeline tests on a synthetic corpus with known bad documents for each filtering stage."""

import random

import pytest

import corpus_pipeline
from bomcast.llm.piece_sampling import decode_pieces
from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents, random_sentence
from tests.tables import make_df

RNG = random.Random(16)
BENCHMARK_ITEM = random_sentence(RNG, 30)
CLEAN_DOCS = [(id_, random_sentence(RNG, 120)) for id_ in range(100)] + [
    (None, random_sentence(RNG, 9)),
    (500, ""),
]
BAD_DOCS_BY_STAGE = {
    "toxicity": [
        (id_, f"{random_sentence(RNG, 40)} You snurg.") for id_ in range(100, 130)
    ],
    "exact_dedup": [(-1, CLEAN_DOCS[3][1]), CLEAN_DOCS[4], (499, None)],
    "jaccard_join": [
        (200, CLEAN_DOCS[5][1].upper()),
        (201, f"{CLEAN_DOCS[6][1]} and more"),
    ],
    "decontamination": [
        (
            300,
            f"{random_sentence(RNG, 50)} {BENCHMARK_ITEM[:40]}??{BENCHMARK_ITEM[43:]} {random_sentence(RNG, 50)}",
        )
    ],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(id_, int(id_ >= 100)) for id_ in range(20, 125)]
    tables = {
        "documents": make_documents(spark, sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS)),
        "labels": make_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": make_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_its_bad_documents_and_clean_documents_are_encoded(
    spark, source, piece_model, monkeypatch
):
    stage_outputs = []
    original_store = corpus_pipeline.store

    def spy_store(df):
        stage_outputs.append(original_store(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", spy_store)
    encoded_df = corpus_pipeline.run(spark, source)
    remaining_bad_docs = dict(BAD_DOCS_BY_STAGE)
    for (stage_name, _), stage_df in zip(corpus_pipeline.STAGES[:-1], stage_outputs):
        del remaining_bad_docs[stage_name]
        assert stage_df.dtypes == make_documents(spark, []).dtypes
        assert_rows_equal(
            stage_df.select("doc_id", "text"),
            sum(remaining_bad_docs.values(), CLEAN_DOCS),
        )
    first_sample_df = encoded_df.selectExpr("doc_id", "samples[0].ids AS ids")
    assert_rows_equal(decode_pieces(first_sample_df, piece_model), CLEAN_DOCS)


def test_every_stage_handles_empty_input(spark, source):
    df = make_documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        df = stage(spark, df, source)
    assert df.collect() == []
