"""Three-pass reconciliation plans for single-export, batch and incremental runs."""
