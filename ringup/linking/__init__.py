"""Record linkage for orders, transactions and codes that the three matching passes miss or leave ambiguous."""
