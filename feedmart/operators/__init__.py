"""Row-set operators over listing, summary and run-log DataFrames."""
