"""Query-level plans: the catalog questions, the dashboard datasets and the load jobs."""
