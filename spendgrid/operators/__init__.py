"""Relational operators of the billing jobs: filters, aggregates, allocation, budgets."""
