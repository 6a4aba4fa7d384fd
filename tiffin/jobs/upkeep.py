"""Lake maintenance: compact small files and list unreferenced files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.sources.files import input_files, plain_uri
from tiffin.sources.lake import Lake
from tiffin.sources.table import Table

SMALL_FILE_BYTES = 16 * 1024**2


def compact_small_files(table: Table, small_bytes: int = SMALL_FILE_BYTES) -> None:
    """Compact the small files from streaming writes into fewer, larger files without changing any rows."""
    commit = table.last_commit()
    if len(commit.files) > 1:
        path_rows = (
            _list_files(table, commit.files)
            .filter(col("length") < small_bytes)
            .select("path")
            .collect()
        )
        small_files = [plain_uri(file) for (file,) in path_rows]
        if len(small_files) > 1:
            table.replace_files(
                small_files, table.in_even_files(table.read(commit, small_files))
            )


def list_unreferenced_files(lake: Lake) -> list[str]:
    """List the files that new readers will not open. A retention job can delete them once active readers finish."""
    unreferenced_files = lake.bronze.compacted_files()
    for table in lake.all_tables():
        commit = table.last_commit()
        # Writes with an ID higher than the last commit's may still be in progress.
        cutoff_uri = f"{table.data_uri}write_id={commit.number + 1:012d}"
        commit_files = [
            file
            for file in input_files(_list_files(table, f"{table.path}/commits"))
            if file.endswith(".json")
        ]
        data_files = (
            file
            for file in input_files(_list_files(table, table.path))
            if table.data_uri < file < cutoff_uri
        )
        unreferenced_files += [
            *sorted(set(data_files) - set(commit.files)),
            *commit_files[:-1],
        ]
    return unreferenced_files


def _list_files(table: Table, paths: str | list[str]) -> DataFrame:
    return (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(paths)
    )
