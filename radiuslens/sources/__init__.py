"""Reading the raw tables and CSV drops, and writing tables safely."""
