"""Batch jobs that commit new versions of a store."""
