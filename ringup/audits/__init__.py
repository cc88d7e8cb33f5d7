"""Data quality checks for issues in exports and the POS feed that prevent orders from matching transactions."""
