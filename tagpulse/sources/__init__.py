"""Readers for tables, archives and streams; writers; reliable checkpoints."""
