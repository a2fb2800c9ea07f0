"""DataFrame transformations used by the jobs and reports."""
