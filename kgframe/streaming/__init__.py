"""Streaming of kgframe."""
