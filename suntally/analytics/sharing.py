"""Solar sharing settlement: allocate each grid area's surplus to its importing sites per quarter-hour.

Amounts are allocated in whole Wh using the largest remainder method, so total supplied equals total received. Areas
are skewed (one may hold a third of the fleet), so an area's sites are never ranked in a single task. The allocation is
computed on a histogram of net energy, and only sites tied for the last leftover Wh are ranked, in blocks of site ids.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, greatest, least, lit

from suntally.functions.periods import label_months, month_start
from suntally.operators.ordering import with_running_aggregates
from suntally.schemas import Layout
from suntally.session import materialize

AMOUNT_COLUMNS = ("need_wh", "surplus_wh", "received_wh", "supplied_wh")
SETTLEMENT = Layout(
    {
        "site_id": "bigint",
        "quarter_start": "timestamp_ntz",
        "grid_area": "string",
        **dict.fromkeys(AMOUNT_COLUMNS, "bigint"),
    },
    ("site_id", "quarter_start"),
    "quarter_start",
)
AREA_QUARTER_KEY = ["grid_area", "quarter_start"]
IDS_PER_BLOCK = 1 << 16


def settle_sharing(quarters: DataFrame, sites: DataFrame) -> DataFrame:
    """Return a ``SETTLEMENT`` row per ``compute_quarter_hour_energy`` row with non-negative values and a known area.

    Each area shares the lesser of its total demand and total surplus. Sites receive pro rata to their demand and
    supply pro rata to their surplus. Shares are rounded down, and the leftover is allocated one Wh per site by
    descending remainder, with ties broken by lowest ``site_id``.
    """
    net_energy = materialize(
        quarters.filter("import_wh >= 0 AND export_wh >= 0")
        .join(sites.select("site_id", "grid_area").dropna(), "site_id")
        .selectExpr(*AREA_QUARTER_KEY, "site_id", "import_wh - export_wh AS net")
    )
    shares = net_energy.join(
        materialize(_compute_pro_rata_shares(net_energy)), [*AREA_QUARTER_KEY, "net"]
    )
    needs_tiebreak = expr("spare > 0 AND spare < tied")
    tied_sites = shares.filter(needs_tiebreak).withColumn(
        "block", expr(f"site_id div {IDS_PER_BLOCK}")
    )
    tie_key = [*AREA_QUARTER_KEY, "needy", "remainder"]
    ranked = with_running_aggregates(
        tied_sites, tie_key, "block", "site_id", earlier={"ahead": (F.sum, lit(1))}
    ).drop("block")
    allocation_sql = "part + int(ahead < spare)"
    return ranked.unionByName(
        shares.filter(~needs_tiebreak).withColumn("ahead", lit(0))
    ).selectExpr(
        *SETTLEMENT.key,
        "grid_area",
        "greatest(net, 0) AS need_wh",
        "greatest(-net, 0) AS surplus_wh",
        f"IF(net > 0, {allocation_sql}, 0) AS received_wh",
        f"IF(net < 0, {allocation_sql}, 0) AS supplied_wh",
    )


def build_monthly_statements(settlement: DataFrame) -> DataFrame:
    """Aggregate each site's quarter-hour settlements into monthly totals."""
    by_month = settlement.groupBy("site_id", month_start("quarter_start"), "grid_area")
    return label_months(
        by_month.agg(
            count("*").alias("quarter_count"),
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
        )
    )


def _compute_pro_rata_shares(net_energy: DataFrame) -> DataFrame:
    """Compute the per-site integer share (``part``) and ``remainder`` for each area, quarter-hour and net energy.

    ``tied`` counts the sites on the same side (receiving or supplying) with the same remainder. ``spare`` is the
    leftover Wh available to them after allocating to sites with larger remainders.
    """
    area_window = Window.partitionBy(*AREA_QUARTER_KEY)
    side_window = Window.partitionBy(*AREA_QUARTER_KEY, "needy")
    remainder_window = side_window.orderBy(desc("remainder"))

    def weighted_sum(amount: str, window: Window) -> Column:
        return expr(f"sum({amount} * homes)").over(window)

    numerator_sql = "CAST(abs(net) AS decimal(18, 0)) * CAST(shared AS decimal(19, 0))"
    tied_count = F.sum("homes").over(remainder_window.rangeBetween(0, 0))
    larger_remainder_count = F.sum("homes").over(remainder_window) - tied_count
    return (
        net_energy.groupBy(*AREA_QUARTER_KEY, "net")
        .agg(count("*").alias("homes"))
        .withColumn("needy", col("net") > 0)
        .withColumn(
            "shared",
            least(
                weighted_sum("greatest(net, 0)", area_window),
                weighted_sum("greatest(-net, 0)", area_window),
            ),
        )
        .withColumn("total", greatest(weighted_sum("abs(net)", side_window), lit(1)))
        .selectExpr(
            "*",
            f"{numerator_sql} div total AS part",
            f"bigint({numerator_sql} % total) AS remainder",
        )
        .withColumns(
            {
                "tied": tied_count,
                "spare": col("shared")
                - weighted_sum("part", side_window)
                - larger_remainder_count,
            }
        )
        .drop("homes", "shared", "total")
    )
