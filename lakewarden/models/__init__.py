"""Models trained on ledger and order data to detect issues that rule-based checks miss."""
