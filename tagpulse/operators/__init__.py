"""Reusable DataFrame operators for posts, trends, engagement, snapshots, text and sketches."""
