"""Helpers for writing streaming input one file at a time and simulating crashes."""

import os
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


class Inbox:
    """A streaming source directory whose files get increasing modification times."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir(parents=True)
        self.path = str(folder)
        self._folder = folder
        self._clock = time.time() - 3600

    def deliver(self, content: pa.Table | str, seconds_later: int = 1) -> None:
        # Use descending file names so that only modification time gives the correct order.
        file = self._folder / f"{999 - len(list(self._folder.iterdir()))}.data"
        temp_file = file.with_name(f".{file.name}")
        if isinstance(content, str):
            temp_file.write_text(content)
        else:
            pq.write_table(content, temp_file)
        self._clock += seconds_later
        os.utime(temp_file, (self._clock, self._clock))
        temp_file.rename(file)


def split_table(table: pa.Table, n_chunks: int) -> list[pa.Table]:
    chunk_size = -(-table.num_rows // n_chunks)
    return [table.slice(index * chunk_size, chunk_size) for index in range(n_chunks)]


def undo_last_commit(job_folder: Path, lose_last_write: bool) -> None:
    """Delete commit markers to simulate a crash just before or after a batch's last write."""
    commits_dir = job_folder / "checkpoint" / "commits"
    batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        *commits_dir.glob(f"{batch_id}"),
        *commits_dir.glob(f".{batch_id}.crc"),
    ]:
        file.unlink()
    if lose_last_write:
        markers = job_folder.glob(f"*/{batch_id:08d}_*/_COMMITTED")
        max(markers, key=lambda marker: marker.stat().st_mtime_ns).unlink()
