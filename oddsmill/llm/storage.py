"""Read and write binary files on shared storage from inside Spark tasks."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession

from oddsmill.runtime.files import HadoopPath
from oddsmill.runtime.scratch import resolve_output_dir

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_new_output_folder(spark: SparkSession, folder: str | None) -> str:
    """Return the full URI of an output folder that must not exist yet; a scratch folder if None."""
    output_path = HadoopPath(spark, resolve_output_dir(spark, folder))
    if output_path.exists():
        raise FileExistsError(output_path.path)
    return output_path.absolute()


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to the target path on success.

    A task that fails midway leaves no visible output, and its retry rewrites the file.
    """
    filesystem, path = _resolve_filesystem(address)
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(address: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


def iter_parquet_rows(file_uris: Iterable[str]) -> Iterator[pa.RecordBatch]:
    """Yield single-row batches from a subset of a Parquet table's ``inputFiles``."""
    for uri in file_uris:
        with open_file(unquote(uri)) as file:
            yield from pq.ParquetFile(file).iter_batches(
                batch_size=1, use_threads=False
            )


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, remainder = address.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{remainder}")
