"""Jobs: each reads a folder of staged tables (or raw files), runs the
operators and, where the job's purpose is to build a table, saves it in the
warehouse.  Every job takes the session and the input folder and returns a
lazy DataFrame with its result."""
