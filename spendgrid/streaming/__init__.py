"""Incremental and streaming loads of export files as they arrive."""
