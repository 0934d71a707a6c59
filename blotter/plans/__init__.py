"""Reports, jobs and backfills built from the operators."""
