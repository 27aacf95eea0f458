"""Data quality checks for data that a load would silently drop, duplicate or give a null key."""
