"""Reports on reconciliation results and the underlying sales data."""
