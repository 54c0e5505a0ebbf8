"""Readers and decoders for the service's tables, topics, archives and images."""
