"""Sinks of kgframe."""
