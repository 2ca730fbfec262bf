"""Feed schemas, readers and the result-table store."""
