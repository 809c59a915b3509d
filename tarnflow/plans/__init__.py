"""Jobs: each reads the tables in a folder and returns its result DataFrame."""
