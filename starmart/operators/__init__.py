"""Pure transformations from DataFrames to DataFrames: dimension and fact
builders, reporting views, dashboard queries, audits, history and
analytics.  None of them reads or writes storage."""
