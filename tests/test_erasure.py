"""Test that erasure deletes all unregistered household data and preserves the rest, even after an interruption."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from suntally.cli import main
from suntally.jobs.erasure import AUDIT, IncompleteErasureError, erase_unregistered
from suntally.schemas import DUMPS, LOCATIONS, METER, SITES
from tests.builders import collect_sorted_rows, table, write_parquet
from tests.failures import stopped_at_write

EXPECTED_ERASURE_REPORT = [
    ("dumps", 1, True, 2, 2),
    ("dumps", 2, False, 1, 0),
    ("dumps", None, False, 1, 0),
    ("locations", 2, False, 1, 0),
    ("meter_readings", 1, True, 2, 2),
    ("meter_readings", 2, False, 2, 0),
]


@pytest.fixture
def tables(spark, store):
    """Create test tables. Of three date partitions, registered site 1 is alone in the first and shares the second."""
    tables = {"meter_readings": store.meter, "dumps": store.table("dumps", DUMPS)}
    tables["locations"] = store.table("locations", LOCATIONS)
    for site_id in (1, 2):
        rows = [(site_id, f"2021-06-0{day}") for day in (site_id, site_id + 1)]
        store.meter.append(table(spark, METER, "site_id sample", *rows))
    tables["dumps"].append(
        table(spark, DUMPS, "site_id line_id", (1, 1), (1, 1), (2, 2), (None, 3))
    )
    tables["locations"].append(table(spark, LOCATIONS, "site_id", (2,)))
    return tables


@pytest.fixture
def erase(spark, store, tables):
    return lambda: erase_unregistered(
        table(spark, SITES, "site_id", (1,), (9,)), tables, store.table("audit", AUDIT)
    )


def read_stored_site_ids(tables) -> set[int]:
    files = [
        file
        for stored_table in tables.values()
        for file in Path(stored_table.location).rglob("*.parquet")
    ]
    return {
        site_id
        for file in files
        for site_id in pq.ParquetFile(file).read()["site_id"].to_pylist()
    }


def test_erasure_rewrites_only_affected_files_and_is_idempotent(
    store, tables, erase, tmp_path
):
    unaffected_files = sorted(Path(store.meter.location, "day=2021-06-01").iterdir())
    assert collect_sorted_rows(
        erase()
    ) == EXPECTED_ERASURE_REPORT and read_stored_site_ids(tables) == {1}
    assert (
        sorted(Path(store.meter.location, "day=2021-06-01").iterdir())
        == unaffected_files
    )

    sites_path = write_parquet(tmp_path / "sites.parquet", SITES, [{"site_id": 1}])
    audit_table = store.table("audit", AUDIT)
    locations = [stored_table.location for stored_table in tables.values()]
    command = [
        "erase-unregistered",
        "--audit",
        audit_table.location,
        "--tables",
        *locations,
    ]
    main([*command, "--sites", sites_path])
    assert collect_sorted_rows(audit_table.read()) == [
        (1, *row) for row in EXPECTED_ERASURE_REPORT
    ] + [(2, *row) for row in EXPECTED_ERASURE_REPORT if row[2]]
    with pytest.raises(SystemExit, match="registers no site"):
        main([*command, "--sites", write_parquet(tmp_path / "none.parquet", SITES, [])])


@pytest.mark.parametrize("stop", [2, 4])
def test_interrupted_run_resumes_with_original_counts(store, tables, erase, stop):
    with stopped_at_write(stop):
        erase()
    if stop == 2:
        # Simulate a crash after Spark deletes the old partition directory but before it commits the new one.
        shutil.rmtree(Path(store.meter.location, "day=2021-06-02"))
    erase()
    assert (
        collect_sorted_rows(
            store.table("audit", AUDIT).read().filter("run = 1").drop("run")
        )
        == EXPECTED_ERASURE_REPORT
    )
    assert read_stored_site_ids(tables) == {1}


def test_staging_data_from_interrupted_compaction_blocks_completion(
    store, tables, erase
):
    with stopped_at_write(1):
        store.meter.compact(date.max)
    with pytest.raises(
        IncompleteErasureError, match=f"{store.meter.location}/_staging"
    ):
        erase()
    shutil.rmtree(Path(store.meter.location, "_staging"))
    assert collect_sorted_rows(
        erase()
    ) == EXPECTED_ERASURE_REPORT and read_stored_site_ids(tables) == {1}
