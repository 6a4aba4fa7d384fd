"""Integration with external tools: SQL views over the lake, and import and export in any Spark format."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.plans.marts import staged_features, staged_metrics
from tiffin.schemas import BRONZE_FIELDS, SILVER_FIELDS
from tiffin.sources.lake import Lake
from tiffin.sources.table import Table

STAGING_VIEWS = {
    "stg_eta_model_features": staged_features,
    "stg_restaurant_ops_metrics": staged_metrics,
}
# Spark config key for the catalog database that exposes Gold and the marts.
DATABASE_CONF_KEY = "spark.tiffin.database"

# Internal bookkeeping columns, excluded from the views.
_INTERNAL_COLUMNS = {
    "restaurant_ops_metrics": ["window_date"],
    "eta_model_features": ["status"],
}

# Tables ingested directly from Kafka still use the Kafka source's column names.
_KAFKA_COLUMN_RENAMES = {"partition": "kafka_partition", "offset": "kafka_offset"}


def get_views(lake: Lake, names: Collection[str] | None = None) -> dict[str, DataFrame]:
    """Return current snapshots of all or the named existing tables and their staging views, keyed by name."""
    tables = {
        name: table.read().drop(*_INTERNAL_COLUMNS.get(name, []))
        for name, table in lake.named_tables(names).items()
        if table.exists()
    }
    staging_views = {
        name: view_def(tables[view_def.source])
        for name, view_def in STAGING_VIEWS.items()
        if view_def.source in tables
    }
    return tables | staging_views


def refresh_table_views(lake: Lake, name: str) -> None:
    """Refresh a table's view and its staging view to read the latest commit.

    If ``spark.tiffin.database`` is set, the views are created in that catalog database, where every
    session on the same metastore can query them. Otherwise they are session-scoped temporary views.
    """
    spark, views = lake.spark, get_views(lake, [name])
    database = spark.conf.get(DATABASE_CONF_KEY, None)
    if not database:
        for view_name, df in views.items():
            df.createOrReplaceTempView(view_name)
        return

    table = lake.named_tables([name])[name]
    columns = views[name].dtypes
    if files := ",".join(
        file.removeprefix(table.data_uri) for file in table.last_commit().files
    ):
        scan = f"parquet.`{table.data_uri}{{{files}}}` WITH ('mergeSchema' = 'true')"
        query = f"SELECT {', '.join(column for column, _ in columns)} FROM {scan}"
    else:
        query = f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {column}' for column, dtype in columns)} LIMIT 0"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    for view_name in views.keys() & STAGING_VIEWS.keys():
        view_def = STAGING_VIEWS[view_name]
        query = f"SELECT {', '.join(view_def.columns)} FROM {database}.{name} WHERE {view_def.condition}"
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view_name} AS {query}")


def create_views(lake: Lake) -> None:
    """Register the ``get_views`` results as temporary views, pinned to their snapshots until the next call."""
    for name, df in get_views(lake).items():
        df.createOrReplaceTempView(name)


def export_table(
    lake: Lake, name: str, path: str, file_format: str = "parquet"
) -> None:
    """Export a view from ``get_views`` to a new directory, such as a warehouse's external table location."""
    views = get_views(lake)
    if name not in views:
        raise ValueError(f"{lake.root} has no table {name}; it has: {', '.join(views)}")
    views[name].write.format(file_format).save(path)


def read_external_bronze(
    lake: Lake, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read externally managed Bronze data, for merging into the lake or rebuilding it."""
    return _conform_to_schema(
        lake.spark.read.format(file_format).load(path), BRONZE_FIELDS
    )


def import_silver(lake: Lake, path: str, file_format: str = "parquet") -> None:
    """Initialize Silver from an external table that has one row per order step."""
    _require_new_silver(lake).overwrite(
        _conform_to_schema(
            lake.spark.read.format(file_format).load(path), SILVER_FIELDS
        )
    )


def import_silver_in_place(lake: Lake, path: str) -> None:
    """Initialize Silver by registering existing Parquet files that match its schema in place.

    No data is copied, so the runtime does not depend on the row count. The files must not be
    modified or deleted until Silver has been rebuilt.
    """
    actual_dtypes = dict(lake.spark.read.parquet(path).dtypes)
    mismatched_columns = [
        f"{name} {dtype}"
        for name, dtype in SILVER_FIELDS.items()
        if actual_dtypes.get(name) != dtype
    ]
    if mismatched_columns:
        raise ValueError(
            f"{path} has to be copied, as it lacks these columns: {', '.join(mismatched_columns)}"
        )
    _require_new_silver(lake).adopt(path, SILVER_FIELDS)


def _require_new_silver(lake: Lake) -> Table:
    if lake.silver.exists():
        raise FileExistsError(f"{lake.silver.path} exists already")
    return lake.silver


def _conform_to_schema(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(_KAFKA_COLUMN_RENAMES).select(
        *(col(name).cast(dtype) for name, dtype in fields.items())
    )
