"""Functions of kgframe."""
