"""Entry points that combine sources, operators and storage into end-to-end jobs."""
