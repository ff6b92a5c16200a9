"""Layer jobs, gates and the end-to-end run: the calls a user makes."""
