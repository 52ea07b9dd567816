"""Column expressions shared by the jobs: text, times, amounts, hashes and JSON paths."""
