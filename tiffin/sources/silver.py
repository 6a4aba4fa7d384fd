"""The Silver table and its change data feed, consumed by incremental refreshes and live views.

A change record is the new Silver row plus a ``replaced`` struct with the pre-image of the updated row,
which is null for inserts. Each upsert publishes its changes as one Parquet folder before it commits:

    <table>/changes/<commit>/<batch>/*.parquet
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, isnotnull, lit, struct

from tiffin.domain import EVENT_ORDER, STEP_KEY
from tiffin.operators.frames import create_small_df, union_by_name
from tiffin.operators.joins import null_safe_join, semi_join
from tiffin.operators.key_filter import bloom_filter_by_keys
from tiffin.operators.positions import Positions, row_position
from tiffin.schemas import SILVER_FIELDS, to_ddl
from tiffin.sources.scratch import materialize
from tiffin.sources.table import Batch, Commit, Table

REPLACED = "replaced"
_PREIMAGE_COLUMNS = ("restaurant_id", "driver_id", "order_value_usd", *EVENT_ORDER)
CHANGE_FIELDS = SILVER_FIELDS | {
    REPLACED: f"struct<{to_ddl({name: SILVER_FIELDS[name] for name in _PREIMAGE_COLUMNS})}>"
}


def as_inserts(silver_df: DataFrame) -> DataFrame:
    """Convert Silver rows to insert change records with a null pre-image."""
    return silver_df.withColumn(REPLACED, lit(None).cast(CHANGE_FIELDS[REPLACED]))


class SilverTable(Table):
    """The Silver table, with one row per order step."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STEP_KEY)

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        *,
        only_newer_by: Sequence[str] | None = None,
    ) -> None:
        """Upsert one row per order step and publish the changes to the change feed.

        Matching scans only the key columns; other columns are read only from files that contain a match.
        Files with updated rows are rewritten without shuffling their unchanged rows or the inserts.
        With ``only_newer_by``, a row is updated only if the source row is greater in those columns.
        """
        last_commit = self.last_commit()
        if last_commit.holds(batch):
            return
        if not last_commit.files:
            return self._add(last_commit, batch, df)
        # Staging the batch gives it accurate size statistics, so Spark can broadcast it when it is small.
        staged_files = self._write(last_commit, df)
        df = _read_with_same_schema(df, *staged_files)
        # A large batch needs a shuffle join. The Bloom filter drops most unmatched target keys before the shuffle.
        target_keys = bloom_filter_by_keys(
            self.read(last_commit).select(*STEP_KEY, row_position().alias("held")),
            df,
            STEP_KEY,
        )
        source_keys = df.select(*STEP_KEY, row_position().alias("offered"))
        matches = materialize(
            null_safe_join(target_keys, source_keys, STEP_KEY, "inner"), "known"
        )
        match_count, matched_key_count = matches.agg(
            count("*"), count_distinct(struct(*STEP_KEY))
        ).first()
        # The staged files can be committed as is, provided each of their rows is applied exactly once.
        can_reuse_staged = (
            match_count == matched_key_count and dict(df.dtypes) == last_commit.fields
        )
        if not match_count:
            return self._add(
                last_commit, batch, df, staged_files if can_reuse_staged else ()
            )

        target_pos, source_pos = Positions.of(matches, "held", "offered")
        files = self.files_of(target_pos.in_same_files)
        preimages = target_pos.rows_of(self.read(last_commit, files)).select(
            *STEP_KEY, struct(*_PREIMAGE_COLUMNS).alias(REPLACED)
        )
        updates = null_safe_join(source_pos.rows_of(df), preimages, STEP_KEY, "inner")
        if only_newer_by:
            target_version = struct(*(f"{REPLACED}.{name}" for name in only_newer_by))
            updates = updates.filter(target_version < struct(*only_newer_by))
        changes = self._record(
            last_commit,
            batch,
            union_by_name(as_inserts(source_pos.rest_of(df)), updates),
        )
        if only_newer_by:
            superseded = materialize(
                semi_join(matches, changes.filter(isnotnull(REPLACED)), STEP_KEY),
                "outdated",
            )
            if superseded.count() < match_count:
                can_reuse_staged = False
                (target_pos,) = Positions.of(superseded, "held")
                files = self.files_of(target_pos.in_same_files)

        if can_reuse_staged:
            rewritten_files = self._write(
                last_commit, target_pos.rest_of(_read_with_same_schema(df, *files))
            )
            self._commit(
                last_commit,
                batch,
                files=sorted(
                    {*last_commit.files, *staged_files, *rewritten_files} - set(files)
                ),
            )
        else:
            df = changes.drop(REPLACED)
            self.replace_files(
                files,
                (
                    union_by_name(df, target_pos.rest_of(self.read(last_commit, files)))
                    if files
                    else df
                ),
                batch,
            )

    def changes(self, after_version: int, end_commit: Commit) -> DataFrame:
        """Return the changes after ``after_version`` through ``end_commit``. Compaction produces no changes."""
        if after_version < end_commit.last_overwrite:
            raise ValueError(
                f"{self.path} was replaced as a whole; what depends on it has to be built in full"
            )
        folders = (
            f"changes/{version:012d}"
            for version in range(after_version + 1, end_commit.number + 1)
        )
        paths = [
            f"{self.path}/{folder}/{name}"
            for folder in folders
            for name in self._folder.names(f"{folder}/*")
        ]
        reader = self.spark.read.schema(to_ddl(CHANGE_FIELDS))
        return (
            reader.parquet(*paths)
            if paths
            else create_small_df(self.spark, [], CHANGE_FIELDS)
        )

    def change_stream(self) -> DataFrame:
        """Stream all changes in commit order. Micro-batches contain whole commits, preserving ingestion order."""
        self._folder.create(f"changes/{0:012d}/start")
        return self.spark.readStream.schema(to_ddl(CHANGE_FIELDS)).parquet(
            f"{self.path}/changes/[0-9]*/*"
        )

    def _add(
        self,
        last_commit: Commit,
        batch: Batch | None,
        df: DataFrame,
        staged_files: Sequence[str] = (),
    ) -> None:
        """Write an insert-only batch, reusing its ``staged_files`` if given."""
        changes = self._record(last_commit, batch, as_inserts(df))
        if staged_files:
            self._commit(
                last_commit, batch, files=sorted({*last_commit.files, *staged_files})
            )
        else:
            self.append(changes.drop(REPLACED), batch)

    def _record(
        self, last_commit: Commit, batch: Batch | None, changes: DataFrame
    ) -> DataFrame:
        """Publish changes unless an earlier attempt of the batch already did, and return the published records."""
        commit_dir = f"changes/{last_commit.number + 1:012d}"
        batch_dir = f"{commit_dir}/{uuid.uuid5(uuid.NAMESPACE_OID, repr(batch)) if batch else uuid.uuid4()}"
        if not self._folder.exists(batch_dir):
            staging_dir = f"changes/drafts/{uuid.uuid4()}"
            changes.write.parquet(f"{self.path}/{staging_dir}")
            self._folder.create(commit_dir)
            self._folder.publish(staging_dir, batch_dir)
        return _read_with_same_schema(changes, f"{self.path}/{batch_dir}")


def _read_with_same_schema(df: DataFrame, *paths: str) -> DataFrame:
    # A micro-batch has its own SparkSession. Reading through it applies its config to the table's files too.
    return df.sparkSession.read.schema(df.schema).parquet(*paths)
