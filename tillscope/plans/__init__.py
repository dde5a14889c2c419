"""Publication plans that map each report to its raw input files and result table."""
