"""Shared utilities for scalable operators: table size statistics, skew-resistant joins and distributed ordering."""
