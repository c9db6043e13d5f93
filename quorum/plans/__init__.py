"""Reports and whole jobs, each a function of DataFrames plus a ``run_*`` reader over a folder of extracts."""
