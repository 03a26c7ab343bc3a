"""Typed readers of the platform and registrar tables, and report sinks."""
