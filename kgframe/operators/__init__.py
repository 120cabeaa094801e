"""Operators of kgframe."""
