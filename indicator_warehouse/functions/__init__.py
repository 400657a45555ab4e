"""Column expressions shared by the jobs: typing, calendar, keys and rounding."""
