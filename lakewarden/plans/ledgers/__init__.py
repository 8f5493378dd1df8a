"""Ledger reports, audits and transfers."""
