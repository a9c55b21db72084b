"""Reusable DataFrame operators: filters, high-water marks, ordered windows and interval joins."""
