"""Column expressions for dates, numbers and string formatting of published forecasts."""
