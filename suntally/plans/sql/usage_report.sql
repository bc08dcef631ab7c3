SELECT * EXCLUDE (grain) FROM ${usage_periods} WHERE grain = 'month'
