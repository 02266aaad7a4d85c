"""Where the warehouse reads from and writes to: staged Parquet tables,
raw CSV files, landing folders and the saved warehouse tables."""
