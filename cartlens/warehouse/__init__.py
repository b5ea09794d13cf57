"""Persisted tables that are updated incrementally per delivery and recover from interrupted runs."""
