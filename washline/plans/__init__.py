"""Daily pipelines: audience selection, publishing, and maintenance of the targets and history tables."""
