"""Incremental and streaming jobs that keep the landed table and reports current."""
