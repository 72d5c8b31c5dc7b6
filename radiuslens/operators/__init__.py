"""Reusable DataFrame operators for keyed change logs and hour grids."""
