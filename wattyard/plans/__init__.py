"""Helpers for multi-step jobs: durable intermediate results and concurrent actions."""
