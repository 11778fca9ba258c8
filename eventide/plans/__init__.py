"""Jobs over a data folder: each reads the stored tables and returns the result DataFrame."""
