"""Reading landed responses and stored feed tables, and writing tables."""
