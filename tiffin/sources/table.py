"""A Parquet table with atomic, idempotent writes.

Every write goes to a new directory, and a small commit manifest then lists the files that make up the
table. As a result, a job that fails midway changes nothing, readers get a consistent snapshot, and a
read is a plain Parquet scan. A table supports one writer at a time and never deletes files.

    <table>/data/write_id=<commit>-<random>/[<partition>=<value>/]*.parquet
    <table>/commits/<commit // 1000>/<commit>.json
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tiffin.operators.frames import create_small_df, union_by_name
from tiffin.operators.joins import semi_join, anti_join
from tiffin.schemas import to_ddl
from tiffin.sources.files import Folder, input_files, plain_uri
from tiffin.sources.scratch import materialize


class Batch(NamedTuple):
    """Idempotency key that lets a table skip a replayed write. Numbers must increase for each writer."""

    writer: str
    number: int


@dataclass(frozen=True)
class Commit:
    """Snapshot of a table's schema and files after a write. Commit 0 is the state before the first write."""

    number: int = 0
    fields: dict[str, str] = field(default_factory=dict)
    files: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    last_overwrite: int = 0
    # Checkpoint set by the writing job to record how much of its input the table reflects.
    built_from: Any = None

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.writer, -1) >= batch.number


class Table:
    """A path-based Parquet table that supports upserts on ``keys``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.keys = list(keys)
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.data_uri = f"{self._folder.uri()}/data/"

    def last_commit(self) -> Commit:
        for commit_dir in reversed(self._folder.names("commits/*")):
            if name := self._folder.last_name(f"commits/{commit_dir}/*.json"):
                commit = Commit(
                    **json.loads(self._folder.read_text(f"commits/{commit_dir}/{name}"))
                )
                return replace(
                    commit,
                    files=[
                        file if "://" in file else self.data_uri + file
                        for file in commit.files
                    ],
                )
        return Commit()

    def exists(self) -> bool:
        return self.last_commit().number > 0

    def read(
        self, commit: Commit | None = None, files: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the snapshot at ``commit`` (default: latest), optionally only ``files``. Unaffected by later writes."""
        commit = commit or self.last_commit()
        if not commit.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        files = commit.files if files is None else files
        if not files:
            return create_small_df(self.spark, [], commit.fields)
        options = {"basePath": self.data_uri} if self.partition_by else {}
        return (
            self.spark.read.schema(to_ddl(commit.fields))
            .options(**options)
            .parquet(*files)
            .select(*commit.fields)
        )

    def read_or_empty(self, like: DataFrame) -> DataFrame:
        """Read the table if it exists; otherwise return an empty DataFrame with the schema of ``like``."""
        return (
            self.read()
            if self.exists()
            else create_small_df(self.spark, [], dict(like.dtypes))
        )

    def files_of(self, filter_fn: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the files containing rows that match ``filter_fn``. Only the filter's columns are read."""
        commit = self.last_commit()
        if not commit.files:
            return []
        matched_df = filter_fn(
            self.read(commit).withColumn("_file", col("_metadata.file_path"))
        )
        return [
            plain_uri(file)
            for (file,) in matched_df.select("_file").distinct().collect()
        ]

    def in_even_files(self, df: DataFrame) -> DataFrame:
        """Rebalance before writing, so a small partition gets one file and a large one is split across tasks."""
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by
            else df.hint("rebalance")
        )

    def adopt(self, path: str, fields: Mapping[str, str]) -> None:
        """Overwrite the table by registering external Parquet files, which are never copied or modified."""
        last = self.last_commit()
        files = input_files(self.spark.read.schema(to_ddl(fields)).parquet(path))
        self._commit(
            last, None, fields=dict(fields), files=files, last_overwrite=last.number + 1
        )

    def overwrite(
        self, df: DataFrame, batch: Batch | None = None, built_from: Any = None
    ) -> None:
        """Overwrite the table's data and schema."""
        last = self.last_commit()
        if not last.holds(batch):
            changes = {
                "fields": dict(df.dtypes),
                "files": self._write(last, df),
                "built_from": built_from,
            }
            self._commit(last, batch, last_overwrite=last.number + 1, **changes)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        self.replace_files([], df, batch)

    def replace_files(
        self,
        files: Sequence[str],
        df: DataFrame,
        batch: Batch | None = None,
        built_from: Any = None,
    ) -> None:
        """Replace ``files`` with ``df``. New columns are appended to the schema and read as null in other files."""
        last = self.last_commit()
        df_types = dict(df.dtypes)
        if type_mismatches := [
            name
            for name, dtype in df_types.items()
            if last.fields.get(name, dtype) != dtype
        ]:
            raise ValueError(
                f"{self.path} stores these columns with another type: {', '.join(type_mismatches)}"
            )
        if not last.holds(batch):
            active_files = sorted({*last.files, *self._write(last, df)} - set(files))
            built_from = built_from or last.built_from
            self._commit(
                last,
                batch,
                fields=last.fields | df_types,
                files=active_files,
                built_from=built_from,
            )

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        *,
        removing: DataFrame | None = None,
        within: Column | str = "true",
    ) -> None:
        """Upsert one row per key using null-safe equality. Only files containing a matching key are rewritten.

        Keys in ``removing`` are deleted unless they also appear in ``df``. ``within`` is a partition pruning
        predicate that must match every existing row with an upserted or deleted key.
        """
        last = self.last_commit()
        if last.holds(batch):
            return
        df = materialize(df, "upsert") if last.files else df
        keys_df = (
            df if removing is None else union_by_name(df, removing.select(*self.keys))
        ).select(*self.keys)
        files = self.files_of(
            lambda existing_df: semi_join(
                existing_df.filter(within), keys_df, self.keys
            )
        )
        if files:
            df = union_by_name(
                df, anti_join(self.read(last, files), keys_df, self.keys)
            )
        self.replace_files(
            files, self.in_even_files(df) if self.partition_by else df, batch
        )

    def _write(self, last: Commit, df: DataFrame) -> list[str]:
        output_path = (
            f"{self.data_uri}write_id={last.number + 1:012d}-{uuid.uuid4().hex[:8]}"
        )
        df.write.parquet(output_path, partitionBy=self.partition_by)
        return input_files(self.spark.read.schema(df.schema).parquet(output_path))

    def _commit(self, last: Commit, batch: Batch | None, **changes: Any) -> None:
        commit = replace(
            last,
            number=last.number + 1,
            batches=last.batches | dict([batch] if batch else []),
            **changes,
        )
        # Store the table's own files as relative paths so the data lake can be relocated.
        manifest = asdict(commit) | {
            "files": [file.removeprefix(self.data_uri) for file in commit.files]
        }
        self._folder.publish_text(
            f"commits/{commit.number // 1000:09d}/{commit.number:012d}.json",
            json.dumps(manifest),
        )
