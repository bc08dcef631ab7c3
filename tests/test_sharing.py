"""Tests for energy sharing: largest remainder allocation of whole Wh and idempotent settlement writes."""

import random
from datetime import date
from fractions import Fraction

import pytest

from suntally.analytics import sharing
from suntally.cli import main
from suntally.jobs.settlement import write_settlement
from suntally.schemas import METER, SITES
from suntally.sources.store import Store
from tests.builders import collect_sorted_rows, table

QUARTER_HOUR_ENERGY = sharing.SETTLEMENT.only().adding(
    import_wh="bigint", export_wh="bigint"
)
NOON = "2021-06-07 12:00:00"


def run_settlement(
    spark, energy: dict[int, tuple], areas: dict[int, str | None]
) -> list[tuple]:
    energy_df = table(
        spark,
        QUARTER_HOUR_ENERGY,
        " ".join(QUARTER_HOUR_ENERGY.names),
        *((site, NOON, *import_export_wh) for site, import_export_wh in energy.items()),
    )
    result = sharing.settle_sharing(
        energy_df, table(spark, SITES, "site_id grid_area", *areas.items())
    )
    return collect_sorted_rows(result, "site_id received_wh supplied_wh")


def reference_allocation(amount: int, weights: dict[int, int]) -> dict[int, int]:
    quotas = {
        site: Fraction(amount * weight, sum(weights.values()))
        for site, weight in weights.items()
    }
    rounded_up_sites = sorted(quotas, key=lambda site: (-(quotas[site] % 1), site))[
        : amount - sum(map(int, quotas.values()))
    ]
    return {
        site: int(quota) + (site in rounded_up_sites) for site, quota in quotas.items()
    }


def test_quarter_hour_settlement_matches_worked_example(spark):
    # Allocate 10 Wh across demands of 5, 5, 5 and 6: 2 Wh each, plus 1 Wh to the largest remainder and 1 Wh to the lowest site ID.
    energy = {
        1: (7, 2),
        2: (5, 0),
        3: (5, 0),
        4: (6, 0),
        5: (1, 11),
        6: (3, 3),
        7: (-1, 99),
        8: (0, 99),
        9: (0, 99),
    }
    areas = dict.fromkeys(range(1, 8), "north") | {8: "North", 9: None}
    expected = [
        (1, 3, 0),
        (2, 2, 0),
        (3, 2, 0),
        (4, 3, 0),
        (5, 0, 10),
        (6, 0, 0),
        (8, 0, 0),
    ]
    assert run_settlement(spark, energy | {10: (0, 99)}, areas) == expected


@pytest.mark.parametrize(
    "nets", [(7, 7, 14, 21, 0, -4), (-2_000_000_000, -1_999_999_999, 1_500_000_000)]
)
def test_allocation_is_exact_with_cross_block_ties_and_large_amounts(
    spark, monkeypatch, nets
):
    monkeypatch.setattr(sharing, "IDS_PER_BLOCK", 16)
    rng = random.Random(0)
    net = {site: rng.choice(nets) for site in range(-100, 200)}
    demand, surplus = (
        {site: max(sign * value, 0) for site, value in net.items()} for sign in (1, -1)
    )
    received, supplied = (
        reference_allocation(min(sum(demand.values()), sum(surplus.values())), weights)
        for weights in (demand, surplus)
    )
    actual = run_settlement(
        spark,
        {site: (demand[site], surplus[site]) for site in net},
        dict.fromkeys(net, "north"),
    )
    assert actual == [(site, received[site], supplied[site]) for site in net]


def test_rerunning_settlement_for_a_date_is_idempotent(spark, store, tmp_path):
    start = "2021-06-06 23:30:00"
    end = "2021-06-07 00:30:00"
    readings = [
        (1, start, 0, 0, 0, 0),
        (1, end, 1, 0, 0, 0),
        (2, start, 0, 0, 0, 0),
        (2, end, 0, 0, 0.4, 0),
    ]
    store.meter.append(
        table(
            spark,
            METER,
            "site_id sample kwh_in_1 kwh_in_2 kwh_out_1 kwh_out_2",
            *readings,
        )
    )
    sites = table(spark, SITES, "site_id grid_area", (1, "north"), (2, "north"))
    store.table("sites", SITES).append(sites)
    settlement_table = write_settlement(store.meter.read(), sites, store)
    first_run = collect_sorted_rows(settlement_table.read())
    main(
        f"settle-sharing --store {store.folder} --first 2021-06-07 --last 2021-06-07 --output {tmp_path}/out".split()
    )
    assert collect_sorted_rows(settlement_table.read()) == first_run
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (1, "2021-06", "north", 4, 1000, 0, 400, 0),
        (2, "2021-06", "north", 4, 0, 400, 0, 400),
    ]
    with pytest.raises(ValueError, match="whole months"):
        write_settlement(
            store.meter.read(),
            sites,
            Store(spark, str(tmp_path), "month"),
            date(2021, 6, 7),
        )
