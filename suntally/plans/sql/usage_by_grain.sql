SELECT * EXCLUDE (period_start, period_end, net_usage) FROM ${usage_periods} WHERE grain <> 'month'
