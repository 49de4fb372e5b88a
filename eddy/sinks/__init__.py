"""Sinks: files, databases, keyed stores and user-defined writers."""
