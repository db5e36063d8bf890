"""Transforms: staging tables, published tables, reports, audits and registry history."""
