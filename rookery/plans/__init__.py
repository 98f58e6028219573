"""End-to-end jobs that chain the pipeline stages. Each is safe to rerun after any interruption."""
