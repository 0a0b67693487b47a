"""Readers of the billing tables and the export files they describe."""
