"""Reading sources and writing tables, views and exports."""
