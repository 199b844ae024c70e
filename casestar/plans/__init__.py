"""Jobs over a folder of report tables: each reads the tables and returns a DataFrame."""
