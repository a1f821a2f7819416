"""End-to-end pipelines: on-demand domain composition, staged builds and incremental merges."""
