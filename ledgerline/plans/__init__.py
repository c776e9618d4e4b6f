"""Composed jobs and named queries over a folder of landed tables."""
