"""Batch jobs that update the warehouse. Each job publishes its data atomically."""
