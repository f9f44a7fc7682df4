"""Cluster runtime utilities: shared directories, durable intermediate results, code distribution and concurrency."""
