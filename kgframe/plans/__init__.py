"""Plans of kgframe."""
