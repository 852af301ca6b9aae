"""Plans: end-to-end jobs that combine sources, operators and sinks."""
