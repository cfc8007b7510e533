"""File ingestion and safe table persistence on shared storage."""
