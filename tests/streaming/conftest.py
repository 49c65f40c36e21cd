"""Fixtures for streaming tests, including a file source that tests populate incrementally."""

from pathlib import Path

import pytest

from segmentry.streaming.runner import read_input_stream
from tests.support import write_rows


class Inbox:
    """Streaming input directory where each list of rows becomes one file and one micro-batch."""

    def __init__(self, spark, input_dir: Path, target: str) -> None:
        self.spark = spark
        self.folder = input_dir
        self.target = Path(target)
        input_dir.mkdir()

    def deliver(self, table: str, *batches):
        """Write one Parquet file per batch and return a stream over all files written so far."""
        for rows in batches:
            write_rows(
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet", table, rows
            )
        return read_input_stream(self.spark, str(self.folder), table, files_per_batch=1)

    def lose_last_commit(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash after the last batch write."""
        for commits_dir in self.target.glob("checkpoints/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for path in (
                commits_dir / str(last_batch_id),
                commits_dir / f".{last_batch_id}.crc",
            ):
                path.unlink(missing_ok=True)


@pytest.fixture
def inbox(spark, tmp_path, target):
    return Inbox(spark, tmp_path / "inbox", target)


@pytest.fixture(autouse=True)
def check_every_plan(scalable_plans):
    """Apply the query plan scalability check to every streaming test."""
