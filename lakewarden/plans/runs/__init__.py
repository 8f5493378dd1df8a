"""Status and history of runs and DAGs."""
