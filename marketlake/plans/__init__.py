"""Jobs: each reads the stored tables from a data folder, runs operators and returns a DataFrame."""
