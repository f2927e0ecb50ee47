"""Batch jobs that update the warehouse or publish tables from it."""
