"""Helpers for testing streaming jobs with incremental input and restarts."""

import shutil
from pathlib import Path

from docloom.sources.tables import SCHEMAS
from tests.support.tables import read_table_rows, write_tables


def run_with_restart(spark, job, data_dir, table, work_dir, output_param="out_dir"):
    """Feed ``table`` to the job in two batches, later rows first, with a restart in between. Return the last result."""
    source_dir = Path(work_dir) / "source"
    source_dir.mkdir()
    for name in SCHEMAS.keys() - {table}:
        (source_dir / f"{name}.parquet").symlink_to(Path(data_dir) / f"{name}.parquet")
    rows = read_table_rows(data_dir, table)
    for batch in (rows[len(rows) // 2 :], rows[: len(rows) // 2]):
        result = job(
            spark,
            write_tables(source_dir, **{table: batch}),
            **{output_param: str(Path(work_dir) / "out")},
        )
    return result


def simulate_crash_before_commit(out_dir, batch_id):
    """Copy ``out_dir`` without the batch's commit files, simulating a crash between the write and checkpoint commit."""

    def ignore_commit_files(directory, _):
        return (
            [str(batch_id), f".{batch_id}.crc"]
            if Path(directory).name == "commits"
            else []
        )

    return shutil.copytree(out_dir, f"{out_dir}-stopped", ignore=ignore_commit_files)
