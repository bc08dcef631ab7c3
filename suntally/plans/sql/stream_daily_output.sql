SELECT * FROM ${daily_output_history}
