"""Jobs that ingest deliveries into landing tables and build the warehouse layers."""
