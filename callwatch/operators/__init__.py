"""DataFrame-to-DataFrame steps shared by the batch and streaming jobs."""

from callwatch.operators import aggregates, ingest, ordering, quality, sketches, topic

__all__ = ["aggregates", "ingest", "ordering", "quality", "sketches", "topic"]
