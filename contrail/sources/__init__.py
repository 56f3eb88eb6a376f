"""Reading landed feed documents and seed files."""
