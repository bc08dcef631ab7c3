"""Tests for JDBC ingestion from an embedded Derby database. All credentials are fake."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from suntally.cli import main
from suntally.jobs import databases
from suntally.schemas import INVERTER
from suntally.sources.database import (
    JdbcTable,
    group_by_connection,
    read_database,
    read_households,
)
from suntally.sources.tables import Table
from tests.builders import collect_sorted_rows, table

DST_TRANSITION_TIMES = (
    "2021-03-14 02:30:00.000001",
    "2021-03-28 02:30:00",
    "2021-10-31 02:30:00",
    "2021-11-07 01:30:00",
)


@pytest.fixture(scope="module")
def readings(spark):
    large_site_rows = (
        (5, f"2021-06-{day:02d} {hour:02d}:00:00", day)
        for day in range(1, 29)
        for hour in (0, 12, 23)
    )
    edge_case_rows = (
        (site_id, time, None)
        for site_id in (-1, 2**40)
        for time in DST_TRANSITION_TIMES
    )
    return table(
        spark,
        INVERTER,
        "site_id sample yield_total",
        *large_site_rows,
        *edge_case_rows,
        (6, "2021-01-01", "99999.9"),
    )


@pytest.fixture(scope="module")
def database(spark, readings):
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    connection = spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true")
    connection.createStatement().execute(
        f"CREATE TABLE readings ({INVERTER.ddl.replace('_ntz', '')})"
    )
    view_columns = ", ".join(INVERTER.names[1:])
    connection.createStatement().execute(
        f"CREATE VIEW home AS SELECT {view_columns} FROM readings WHERE site_id = 5"
    )
    connection.close()
    readings.withColumn("sample", col("sample").cast("string")).write.jdbc(
        url, "readings", "append"
    )
    return JdbcTable(url, "app.readings")


def test_large_site_is_read_in_multiple_partitions_without_data_loss(
    spark, database, readings
):
    result_df = read_database(spark, replace(database, rows_per_query=10), INVERTER)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(readings)
    assert (
        result_df.filter("site_id = 5").select(spark_partition_id()).distinct().count()
        > 1
    )


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin"])
def test_timestamps_are_independent_of_jvm_time_zone(spark, database, readings, zone):
    time_zone = spark._jvm.java.util.TimeZone
    original_zone = time_zone.getDefault()
    time_zone.setDefault(time_zone.getTimeZone(zone))
    try:
        assert collect_sorted_rows(
            read_database(spark, database, INVERTER)
        ) == collect_sorted_rows(readings)
    finally:
        time_zone.setDefault(original_zone)


def test_copy_command_reads_connection_from_config_file(
    spark, database, readings, tmp_path
):
    config = tmp_path / "collectors.ini"
    config.write_text(
        f"[database]\nurl = {database.url}\ntable = {database.table}\nuser = ann\npassword = 5%x\n"
    )
    main(["copy-database", "--config", str(config), "--output", str(tmp_path / "copy")])
    assert collect_sorted_rows(
        Table(spark, str(tmp_path / "copy"), INVERTER).read().drop("day")
    ) == collect_sorted_rows(readings)
    assert "5%x" not in repr(JdbcTable.from_config(str(config)))


def test_shards_are_copied_and_counted_as_one_table(
    spark, database, readings, tmp_path, monkeypatch
):
    subqueries = (
        f"(SELECT * FROM app.readings WHERE site_id {condition}) part"
        for condition in ("<= 5", "> 5")
    )
    shards = [replace(database, table=subquery) for subquery in subqueries]
    target = Table(spark, str(tmp_path), INVERTER, "month")
    databases.copy_database(shards, target)
    assert collect_sorted_rows(target.read().drop("day")) == collect_sorted_rows(
        readings
    )
    monkeypatch.setattr(
        databases,
        "read_database",
        lambda *args: read_database(*args).filter("site_id <> 6"),
    )
    with pytest.raises(
        databases.IncompleteCopyError, match="read 92 rows, but .* has 93"
    ):
        databases.copy_database(shards, target)


def test_copy_fails_on_row_count_mismatch(spark, database, tmp_path, monkeypatch):
    monkeypatch.setattr(
        databases,
        "read_database",
        lambda *args: read_database(*args).filter("site_id <> 6"),
    )
    with pytest.raises(databases.IncompleteCopyError, match="read 92 rows"):
        databases.copy_database(
            database, Table(spark, str(tmp_path), INVERTER, "month")
        )


def test_copy_fails_on_incomplete_write(spark, database, tmp_path, monkeypatch):
    monkeypatch.setattr(
        Table,
        "insert_absent",
        lambda table, rows, days: table.append(rows.filter("site_id <> 6")),
    )
    with pytest.raises(databases.IncompleteCopyError, match="lacks 1 of"):
        databases.copy_database(
            database, Table(spark, str(tmp_path), INVERTER, "month")
        )


def test_households_without_site_column_merge_with_overlapping_dates(
    spark, database, tmp_path
):
    target = Table(spark, str(tmp_path), INVERTER, "month")
    for site_id in (8, 9):
        source = replace(database, table="app.home", site_id=site_id, rows_per_query=10)
        databases.copy_database(source, target)
    assert collect_sorted_rows(target.read().groupBy("site_id").count()) == [
        (8, 84),
        (9, 84),
    ]
    assert (
        read_database(spark, source, INVERTER)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_small_households_share_partition_and_large_household_is_split(
    spark, database, readings
):
    query_template = f"(SELECT {', '.join(reversed(INVERTER.names[1:]))} FROM app.readings WHERE site_id = {{}}) own_rows"
    small_sources = [
        replace(
            database, table=query_template.format(site), site_id=site, rows_per_query=10
        )
        for site in (-1, 6, 2**40)
    ]
    large_source = replace(database, table="app.home", site_id=5, rows_per_query=10)
    result_df = read_households(spark, [large_source, *small_sources], INVERTER)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(readings)
    site_partitions = result_df.select("site_id", spark_partition_id()).collect()
    assert (
        len({partition_id for site, partition_id in site_partitions if site != 5}) == 1
    )
    assert (
        len({partition_id for site, partition_id in site_partitions if site == 5}) > 1
    )


def test_groups_only_tables_with_same_url_and_credentials():
    connections = [
        ("one", "ann"),
        ("other", "ann"),
        ("one", "bo"),
        ("one", "ann"),
        ("one", "ann"),
    ]
    tables = [
        JdbcTable(url, "meter", {"user": user}, site_id=site)
        for site, (url, user) in enumerate(connections)
    ]
    assert [
        [source.site_id for source in group] for group in group_by_connection(tables, 2)
    ] == [[0, 3], [4], [1], [2]]


def test_merge_households_command_is_idempotent(spark, database, tmp_path):
    config = tmp_path / "households.ini"
    default_section = f"[DEFAULT]\nurl = {database.url}\ninverter_table = app.home\n"
    config.write_text(f"{default_section}[one]\nsite_id = 8\n[other]\nsite_id = 9\n")
    for run, expected_added in enumerate((168, 0)):
        main(
            f"merge-households --config {config} --store {tmp_path}/store --output {tmp_path}/{run}".split()
        )
        report_df = spark.read.parquet(f"{tmp_path}/{run}")
        assert report_df.selectExpr("sum(row_count)", "sum(added_count)").first() == (
            168,
            expected_added,
        )
