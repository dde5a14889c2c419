"""Payment behaviour and fraud analyses. Each takes typed payments and returns a DataFrame."""
