"""Readers and writers for input tables, the landing zone, snapshots and incrementally updated tables."""
