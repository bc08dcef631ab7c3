"""DataFrame transformations that compute energy balances from the meter and inverter time series.

Consumption is always import - export + generation. Its terms are measured in three ways, which give
different results and are not interchangeable:

* a counter minus its maximum on the previous calendar date (five-minute status, daily totals);
* a counter's maximum minus its minimum within a period, which excludes the delta between periods (usage report,
  period yields, dashboard);
* the maximum daily yield for the date, recomputed from the lifetime counter everywhere except the dashboard.

Min and max ignore nulls, while arithmetic propagates them. Counter resets are not handled here; see
``suntally.analytics.counters``.
"""
