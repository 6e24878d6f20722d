"""Column expressions shared by the jobs: match keys, date and value parsing."""
