"""Table dependency graphs for each domain, and cross-domain jobs."""
