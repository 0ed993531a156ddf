"""Layer refreshes, the end-to-end run and one job per query."""
