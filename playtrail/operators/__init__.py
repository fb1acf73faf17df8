"""Relational operators the jobs are built from: range joins, merges, sessions, graphs."""
