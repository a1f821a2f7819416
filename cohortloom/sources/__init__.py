"""Read deliveries of domain tables and store derived tables."""
