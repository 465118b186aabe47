"""Shared test utilities: brute-force reference implementations, edge-case tables, and assertions."""
