"""Helpers for running this package's NumPy kernels in Spark tasks and for file I/O from those tasks."""

import ctypes
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib.resources import files
from urllib.parse import quote
from weakref import WeakSet

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.arrays import CHUNK_BYTES, iter_chunk_slices
from tiffin.operators.joins import get_shuffle_partitions
from tiffin.sources.files import Folder
from tiffin.sources.scratch import shared_folder

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_initialized = WeakSet()
_HAS_GLIBC = platform.libc_ver()[0] == "glibc"
# glibc mallopt options: M_TRIM_THRESHOLD (-1) caps retained free memory; M_MMAP_THRESHOLD (-3) caps heap allocation size.
_MALLOC_RETENTION_OPTIONS = {-1: 256 * 1024**2, -3: 32 * 1024**2}


def _prepare_session(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured, and ship the library to the executors."""
    # The executor and the Python worker each retain off-heap buffers sized for the largest batch so far.
    if not spark.conf.get(_MAX_BATCH_BYTES_CONF, None):
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES * 7 // 8)
    if spark.sparkContext in _initialized:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        pending = [("tiffin", files("tiffin"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    folder, name = (
        Folder(spark, f"{shared_folder(spark)}/tiffin-code"),
        f"tiffin-{uuid.uuid4().hex}.zip",
    )
    folder.publish_bytes(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri()}/{name}")
    _initialized.add(spark.sparkContext)


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS; the process would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if _HAS_GLIBC:
        ctypes.CDLL(None).malloc_trim(0)


def _then_release(results: Iterator) -> Iterator:
    """Yield the results, then release freed memory so that reused workers do not retain each operator's peak usage."""
    yield from results
    release_memory()


def _keeping_memory(results: Iterator) -> Iterator:
    """Yield the results, retaining freed memory for kernels that would otherwise spend much of their time on page faults."""
    if _HAS_GLIBC:
        for option, size in _MALLOC_RETENTION_OPTIONS.items():
            ctypes.CDLL(None).mallopt(option, size)
    yield from results


def make_text_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that takes a chunk of texts and returns one value per text."""
    _prepare_session(spark)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(texts[chunk_slice])
                for chunk_slice in iter_chunk_slices(texts, chunk_bytes)
            ]
            or [kernel(texts)]
        )

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _then_release(map(apply, batches))

    return arrow_udf(apply_to_batches, return_type)


def map_batches(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | pa.Schema,
    keep_memory: bool = False,
) -> DataFrame:
    _prepare_session(df.sparkSession)
    spark_schema = (
        from_arrow_schema(schema) if isinstance(schema, pa.Schema) else schema
    )
    with_memory_policy = _keeping_memory if keep_memory else _then_release
    return df.mapInArrow(
        lambda batches: with_memory_policy(kernel(batches)), spark_schema
    )


def map_groups(
    df: DataFrame, keys: list[str], kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply a kernel to each group. The caller must ensure that group sizes are bounded."""
    _prepare_session(df.sparkSession)
    # Repartition explicitly: AQE would coalesce partitions by byte size, a poor proxy for a kernel's compute cost.
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(
        lambda group: kernel(group), schema
    )


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Merge or split batches to about ``limit`` bytes each. The batches must have a ``text`` column."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        for chunk in (
            batch[chunk_slice]
            for chunk_slice in iter_chunk_slices(batch["text"], limit)
        ):
            if buffered and buffered_bytes + chunk.nbytes > limit:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
            buffered.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffered:
        yield pa.concat_batches(buffered)


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create an output directory and return its fully qualified URI. An existing directory must be empty."""
    folder = Folder(spark, path)
    if folder.last_name("*"):
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    return folder.uri()


def open_file(uri: str) -> pa.NativeFile:
    """Open a file on shared storage for range reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A retried task overwrites its own output."""
    fs, path = _resolve_filesystem(uri)
    attempt_id = uuid.uuid4().hex
    with open_staged_file(f"{uri}.{attempt_id}") as stream:
        yield stream
    fs.move(_staging_path(f"{path}.{attempt_id}"), path)


def open_staged_file(uri: str) -> pa.NativeFile:
    """Open a staged file for writing. It stays hidden until it is committed by ``commit_staged_files``."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_output_stream(
        _staging_path(path), compression=None, buffer_size=1024**2
    )


def commit_staged_files(df: DataFrame, output_dir: str) -> None:
    """Commit the staged files in ``output_dir`` listed in the ``file`` column. Idempotent under task retries."""

    def commit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(output_dir)
        for batch in batches:
            for path in (f"{root}/{name}" for name in batch["file"].to_pylist()):
                if fs.get_file_info(path).type == FileType.NotFound:
                    fs.move(_staging_path(path), path)
            yield batch

    # Object stores implement rename as a copy, so parallelize across all cores.
    file_names = (
        df.select("file")
        .distinct()
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    map_batches(file_names, commit_partition, "file string").write.format("noop").mode(
        "overwrite"
    ).save()


def _staging_path(path: str) -> str:
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/.{name}.draft"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a:// scheme, but Arrow expects s3://.
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
