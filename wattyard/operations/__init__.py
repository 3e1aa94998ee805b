"""Operational views of the business tables for operators and customers."""
