"""Test reading, overwriting and versioning tables. The database credentials are dummy values."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from bomcast.operators import shuffles
from bomcast.operators.shuffles import prepare_lookup_table
from bomcast.sources import schemas
from bomcast.sources.ledger import KeyedTable
from bomcast.sources.readers import (
    SchemaError,
    read_validated,
    read_sales,
    table_location,
)
from bomcast.sources.scratch import checkpoint_observing, get_checkpoint_dir
from bomcast.sources.tables import RollupTable, SnapshotTable
from tests.compare import assert_rows_equal
from tests.tables import day, make_df, make_sale

NUMBERS_SCHEMA = "number int, pt int"


def make_numbers_df(spark, *rows):
    return make_df(spark, list(rows), NUMBERS_SCHEMA)


@pytest.mark.parametrize(
    "schema, fault",
    [("id int", "id is bigint, not int"), ("name string", "name is missing")],
)
def test_schema_mismatch_fails_before_reading_rows(spark, awkward, schema, fault):
    with pytest.raises(SchemaError, match=fault):
        read_validated(spark, table_location(awkward, "product"), schema)


def test_snapshot_commits_each_label_once_and_reuses_slot_directories(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    labels = ["a", "../b", "c-1", "d e", "a", "../b", "d e"]
    for i, label in enumerate(labels):
        table.commit(table.read().union(make_numbers_df(spark, (i, 0))), label)
    assert_rows_equal(table.read(), [(i, 0) for i in range(4)])
    assert (table.version(), table.label()) == (4, "d e")
    assert len(list(tmp_path.glob("slot-*"))) == 3


def test_failed_commit_leaves_snapshot_readable(spark, tmp_path, stop_at):
    table = SnapshotTable(spark, str(tmp_path), NUMBERS_SCHEMA)
    table.commit(make_numbers_df(spark, (1, 0), (2, 1)), "first")
    with pytest.raises(Exception, match="broken"):
        table.commit(
            table.read().withColumn("pt", raise_error("broken").cast("int")), "second"
        )
    with stop_at("_version"):
        table.commit(make_numbers_df(spark, (9, 9)), "second")
    assert_rows_equal(table.read(), [(1, 0), (2, 1)])
    table.commit(make_numbers_df(spark, (1, 0), (3, 1)), "second")
    assert_rows_equal(table.read(), [(1, 0), (3, 1)])


def test_upsert_replaces_only_given_keys_across_compactions(spark, tmp_path, stop_at):
    table = KeyedTable(spark, str(tmp_path), NUMBERS_SCHEMA, ["pt"], open_entries=2)
    rows = [(1, 0), (1, 0), (2, 1), (3, 2), (4, None)]
    table.start(make_numbers_df(spark, *rows))
    for batch_id, (pt, values) in enumerate(
        [(1, [5, 6]), (2, []), (1, [7]), (2, [8])], start=1
    ):
        previous_rows = rows
        new_rows = [(value, pt) for value in values]
        with stop_at("_batch"):
            table.upsert(
                make_numbers_df(spark, (99, 0)),
                make_numbers_df(spark, (0, 0)),
                batch_id,
            )
        for attempted_id in (batch_id, batch_id, 1):
            table.upsert(
                make_numbers_df(spark, *new_rows),
                make_numbers_df(spark, (0, pt)),
                attempted_id,
            )
        rows = [row for row in rows if row[1] != pt] + new_rows
        assert_rows_equal(table.read(), rows)
        assert_rows_equal(table.read(before=batch_id), previous_rows)


def test_read_sales_accepts_string_date_or_timestamp_ntz(spark, tmp_path):
    sales = make_df(
        spark, [make_sale(1, offset) for offset in (-3, -2, -1, 0)], schemas.TIMED_SALES
    )

    def round_trip_as(data_type):
        cast_df = sales.withColumn("create_date", col("create_date").cast(data_type))
        cast_df.write.parquet(f"{tmp_path}/{data_type}")
        return read_sales(spark, f"{tmp_path}/{data_type}", day(-2), day(0))

    for data_type in schemas.SALE_TIME_TYPES:
        assert_rows_equal(
            round_trip_as(data_type).selectExpr("date(create_date)"),
            [(day(-2),), (day(-1),)],
        )
    with pytest.raises(SchemaError, match="create_date is timestamp"):
        round_trip_as("timestamp")


def make_rollup_table(spark, path):
    def sum_by_pt(df):
        return df.groupBy("pt").agg(F.sum("number").cast("int").alias("number"))

    return RollupTable(spark, str(path), NUMBERS_SCHEMA, "pt", sum_by_pt)


@pytest.mark.parametrize("marker", ["staged/_label-second", "_merged/label-second"])
def test_rollup_merges_each_batch_exactly_once_after_interruption(
    spark, tmp_path, stop_at, marker
):
    table = make_rollup_table(spark, tmp_path)
    with stop_at("_merged/label-first"):
        table.merge(make_numbers_df(spark, (1, 0), (1, 1)), "first")
    table.merge(make_numbers_df(spark, (1, 0), (1, 1)), "first")
    existing_files = set(tmp_path.glob("data/pt=0/*"))
    with stop_at(marker):
        table.merge(make_numbers_df(spark, (10, 1)), "second")
    for label in ("second", "second", "first"):
        table.merge(make_numbers_df(spark, (10, 1)), label)
    table.merge(make_numbers_df(spark), "empty")
    assert_rows_equal(table.read(), [(1, 0), (11, 1)])
    assert set(tmp_path.glob("data/pt=0/*")) == existing_files


def test_checkpoints_are_written_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df, metrics = checkpoint_observing(spark.range(10), total="sum(id)")
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert (checkpointed_df.count(), metrics) == (10, {"total": 45})


def test_cluster_without_checkpoint_directory_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_table_is_broadcast_only_when_measured_size_is_small(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(shuffles, "BROADCAST_BYTES", 10_000)
    for expr, should_broadcast in [
        ("'x'", True),
        ("repeat('x', 5000)", False),
        ("sequence(1, 500)", False),
    ]:
        prepare_lookup_table(spark.range(3).selectExpr(f"{expr} AS value")).explain(
            extended=True
        )
        assert ("broadcast" in capsys.readouterr().out) == should_broadcast
