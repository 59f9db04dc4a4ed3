"""Readers for the point table, the control-file lines, stage lines and raw responses."""
