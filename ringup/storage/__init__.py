"""Job storage: application-scoped scratch tables and versioned tables that persist across runs."""
