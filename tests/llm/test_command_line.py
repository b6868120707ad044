"""Tests for running individual operators by name from the command line."""

import pytest
from pyspark.errors import AnalysisException

from bomcast.llm import queries
from bomcast.llm.__main__ import COMMANDS, main
from tests.compare import assert_rows_equal


def test_command_writes_output_and_refuses_to_overwrite(spark, tiny, tmp_path):
    output_path = str(tmp_path / "examples")
    main(["reply_examples", tiny, output_path])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["token_counts", tiny, output_path])
    assert_rows_equal(
        spark.read.parquet(output_path), queries.reply_examples(spark, tiny)
    )


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(query.__name__ in help_text for query in COMMANDS)
