"""Read-only jobs that explain audience selection, audit message delivery and measure campaign performance."""
