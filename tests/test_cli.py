"""Tests for the command-line interface."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from docloom import cli
from docloom.functions.embedding import word_hash_model
from docloom.sources import archives
from docloom.sources.tables import create_small_df


def test_options_are_parsed_by_parameter_type():
    parse = cli.build_parser().parse_args
    assert parse(["offer_summary", "data", "--bound", "2024-06-01"]).bound == datetime(
        2024, 6, 1
    )
    assert parse(["find_orders", "data", "--statuses", "A", "B"]).statuses == ["A", "B"]
    assert parse(["restore_backup", "run", "--no-skip-system"]).skip_system is False
    assert parse(["enrich_orders_merge", "data", "--where", "pk = 1"]).where == "pk = 1"
    model = "docloom.functions.embedding:word_hash_model"
    assert parse(["embed_plots", "data", "--model", model]).model is word_hash_model


def test_readme_lists_all_jobs_and_examples_run(spark, odd_dir, out_dir):
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        code = example.replace('build_session("local[8]")', "spark").replace(
            '"/data/tables"', repr(odd_dir)
        )
        exec(code.replace('"/data/', f'"{out_dir}/'), {"spark": spark})


def test_result_option_writes_parquet_to_given_path(spark, odd_dir, out_dir):
    assert (
        cli.main(
            ["movies_in_genres", odd_dir, "--genres", "Drama", "--result", out_dir],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(out_dir).select(
        "matched_genres"
    ).distinct().collect() == [(["Drama"],)]


@pytest.mark.parametrize(("line", "status"), [('{"_id":"1"}', 0), ("{", 1)])
def test_restore_exits_nonzero_if_a_database_fails(
    spark, out_dir, capsys, line, status
):
    """The truncated JSON line is synthetic test data."""
    archives.write_database_archives(
        create_small_df(spark, [("shop", "orders", 1, line)], archives.LINE_SCHEMA),
        out_dir,
    )
    assert cli.main(["restore_backup", out_dir], spark) == status
    assert "shop" in capsys.readouterr().out
