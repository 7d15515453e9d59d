"""Reading and writing the lake, broker records and the warehouse."""
