"""Reading and writing tables, landing folders and published documents."""
