"""DataFrame-to-DataFrame transformations: staging, star schema, metrics, marts, summaries, checks."""
