"""Jobs: each reads the input tables from a folder and returns the result DataFrame."""
