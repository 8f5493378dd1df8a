"""Healing actions for failed checks and reports on their effectiveness."""
