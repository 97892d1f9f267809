"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Each task attempt writes uniquely named files and returns their metadata as rows. Spark commits the
rows of one attempt per task to a manifest. Readers only open files listed in the manifest, so
output from failed or speculative attempts is never visible.
"""

import re
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tallygrid.filesystem import HadoopPath


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a fully qualified, unescaped Hadoop path to an Arrow filesystem and path."""
    scheme, authority, fs_path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), fs_path
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    fs, root = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority or ''}/")
    return fs, root.rstrip("/") + fs_path


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file and return its name and output stream. ``folder`` must include a URI scheme."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    name = f"{uuid4().hex}{suffix}"
    return name, fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. ``path`` must include a URI scheme."""
    fs, path = _resolve_filesystem(path)
    return fs.open_input_file(path)


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest"


def write_manifest(files: DataFrame, folder: str) -> None:
    """Commit rows with a ``file_name`` as the folder's manifest. Fails if one already exists."""
    files.write.parquet(_manifest_path(folder))


def has_manifest(spark: SparkSession, folder: str) -> bool:
    return HadoopPath(spark, _manifest_path(folder)).exists()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, replacing ``file_name`` with a fully qualified ``path``."""
    path = concat(lit(f"{HadoopPath(spark, folder).qualified()}/"), "file_name")
    return (
        spark.read.parquet(_manifest_path(folder))
        .withColumn("path", path)
        .drop("file_name")
    )
