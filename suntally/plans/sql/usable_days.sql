-- The daily balances whose four terms are known and believable.
SELECT *
FROM ${daily_balance}
WHERE import_kwh BETWEEN 0 AND 300 AND export_kwh BETWEEN 0 AND 300
  AND generation BETWEEN 0 AND 300 AND consumption BETWEEN 0 AND 300
