"""Whole jobs built from the operators: dashboard, backfill, maintenance, reports."""
