"""Fleet analytics beyond the energy reports: data quality, device health, demand and grid conditions."""
