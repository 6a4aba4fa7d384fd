"""Compare each query that can be expressed in SQL with its reference statement, run in DuckDB."""

import pytest
from tests.support import assert_same_rows, run_sql
from tiffin.features import queries as features
from tiffin.features import sql as features_sql
from tiffin.features import supply
from tiffin.jobs import queries as jobs
from tiffin.jobs import sql as jobs_sql


@pytest.mark.parametrize("radii_per_side", [1, supply.RADII_PER_SIDE])
def test_nearby_driver_supply_matches_sql_when_all_cells_are_hot(
    spark, awkward_data, monkeypatch, radii_per_side
):
    monkeypatch.setattr(supply, "RADII_PER_SIDE", radii_per_side)
    monkeypatch.setattr(supply, "CROWDED_ORDERS", 0)
    monkeypatch.setattr(supply, "ORDERS_PER_SHARE", 1)
    actual = features.nearby_driver_supply(spark, awkward_data)
    assert_same_rows(actual, run_sql(features_sql.DRIVERS_NEAR_ORDERS, awkward_data))


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_bronze_compaction_writes_one_file_per_day_and_matches_sql(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    daily_stats = jobs.bronze_compaction(spark, data_dir)
    assert daily_stats.filter("files_after <> 1 OR files_before < 1").isEmpty()
    assert_same_rows(
        daily_stats,
        run_sql(jobs_sql.BRONZE_BY_DAY, data_dir),
        ignore=["files_before", "files_after"],
    )
