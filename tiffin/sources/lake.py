"""Table and directory layout of the data lake."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tiffin.sources.files import Folder
from tiffin.sources.landing import LandingTable
from tiffin.sources.scratch import ScratchFolder
from tiffin.sources.silver import SilverTable
from tiffin.sources.table import Table

_PROPERTIES = {
    "bronze_orders": "bronze",
    "silver_orders": "silver",
    "quarantine_orders": "quarantine",
    "restaurant_ops_metrics": "hourly_metrics",
    "eta_model_features": "eta_features",
    "fct_eta_features": "feature_mart",
    "dim_restaurant_daily_performance": "daily_mart",
}


class Lake:
    """The tables under one root, which may be any path or URI that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, ScratchFolder(spark, "lake").path)

    def table(
        self, name: str, keys: tuple[str, ...] = (), partition_by: str | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", keys, partition_by)

    def model_root(self, name: str) -> str:
        """Return the directory that holds one saved model per training run."""
        return f"{self.root}/models/{name}"

    def named_tables(
        self, names: Iterable[str] | None = None
    ) -> dict[str, Table | LandingTable]:
        """Return the requested layer and mart tables (all by default), keyed by their SQL and CLI names."""
        return {name: getattr(self, _PROPERTIES[name]) for name in names or _PROPERTIES}

    def all_tables(self) -> list[Table]:
        """Return every table with at least one commit, including live view and model tables."""
        folder = Folder(self.spark, self.root)
        names = (
            f"{namespace}/{name}"
            for namespace in folder.names("*")
            for name in folder.names(f"{namespace}/*")
        )
        return [
            self.table(name)
            for name in names
            if folder.last_name(f"{name}/commits/*/*.json")
        ]

    @property
    def checkpoints(self) -> str:
        """The default root directory for streaming checkpoints."""
        return f"{self.root}/_checkpoints"

    @property
    def bronze(self) -> LandingTable:
        return LandingTable(self.spark, f"{self.root}/bronze/orders")

    @property
    def silver(self) -> SilverTable:
        return SilverTable(self.spark, f"{self.root}/silver/orders")

    @property
    def quarantine(self) -> Table:
        return self.table("quarantine/orders")

    @property
    def hourly_metrics(self) -> Table:
        return self.table("gold/restaurant_ops_metrics", partition_by="window_date")

    @property
    def eta_features(self) -> Table:
        return self.table("gold/eta_model_features")

    @property
    def feature_mart(self) -> Table:
        return self.table("marts/fct_eta_features", keys=("order_id",))

    @property
    def daily_mart(self) -> Table:
        return self.table("marts/dim_restaurant_daily_performance")
