"""Check jobs, the suite runner and the catalog of named checks."""
