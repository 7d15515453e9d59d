"""Transforms over feed and serving tables, as DataFrame -> DataFrame functions."""
