"""Jobs that modify stored tables. Each job commits atomically and is safe to rerun."""
