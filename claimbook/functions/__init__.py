"""Column expressions for number parsing and formatting, periods, text matching, column roles and exact aggregates."""
