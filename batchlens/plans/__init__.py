"""End-to-end jobs, one module per raw feed."""
