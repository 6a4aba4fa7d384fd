"""Jobs that reprocess Bronze after data loss, a parser fix, a new field or a new repair for invalid rows.

None of these jobs modifies Bronze.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from tiffin.domain import INGESTION_ORDER, STEP_KEY
from tiffin.jobs.gold import build_gated_gold
from tiffin.operators.latest import get_latest_per_key
from tiffin.plans.bronze import parsed_from_raw, widened
from tiffin.plans.repairs import apply_repairs_and_split, with_repair_values
from tiffin.plans.silver import to_quarantine, to_silver, get_valid_events
from tiffin.sources.lake import Lake
from tiffin.sources.scratch import materialize
from tiffin.sources.table import Table

RECOVERED = "recovery/recovered"
STILL_REJECTED = "recovery/still_rejected"
WIDENED = "bronze/orders_widened"


def rebuild(lake: Lake, bronze_df: DataFrame, at: datetime | str | None = None) -> None:
    """Reparse the raw Bronze payloads, overwrite Silver and quarantine, then run the gated Gold build.

    If the quality gate fails, ``QualityError`` is raised with Silver rebuilt and Gold unchanged. Drain and
    stop the Silver stream first; it can resume from its checkpoint afterwards.
    """
    parsed_df = parsed_from_raw(bronze_df)
    lake.silver.overwrite(to_silver(parsed_df))
    lake.quarantine.overwrite(to_quarantine(parsed_df))
    build_gated_gold(lake, at)


def recover_rejected(lake: Lake, bronze_df: DataFrame) -> DataFrame:
    """Repair rejected rows where possible and return them with the names of the repairs applied.

    Recovered rows are written to ``recovery/recovered`` with the Silver schema, ready to be upserted.
    Unrepairable rows are written to ``recovery/still_rejected``.
    """
    candidates_df = materialize(
        with_repair_values(to_quarantine(bronze_df), get_valid_events(bronze_df)),
        "cures",
    )
    recovered_df, still_rejected_df = apply_repairs_and_split(candidates_df)
    lake.table(RECOVERED).overwrite(recovered_df.drop("repairs"))
    lake.table(STILL_REJECTED).overwrite(still_rejected_df)
    return recovered_df


def upsert_recovered(lake: Lake) -> None:
    """Upsert the recovered rows into Silver, skipping keys that already have a more recently ingested row."""
    recovered_df = get_latest_per_key(
        lake.table(RECOVERED).read(), STEP_KEY, INGESTION_ORDER
    )
    lake.silver.upsert(recovered_df, only_newer_by=INGESTION_ORDER)


def widen_bronze(
    lake: Lake, bronze_df: DataFrame, new_fields: Mapping[str, str]
) -> Table:
    """Write a copy of Bronze with extra columns for ``new_fields``, a mapping of JSON path to SQL type."""
    table = lake.table(WIDENED)
    table.overwrite(widened(bronze_df, new_fields))
    return table
