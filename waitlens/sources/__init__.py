"""Typed scans, payload parsers, the park configuration and sinks."""
