"""Sources of kgframe."""
