"""DataFrame operators: functions from DataFrames to DataFrames (or small aggregates)."""
