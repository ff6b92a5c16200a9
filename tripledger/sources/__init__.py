"""Reading delivered files, binding them to declared schemas, and writing tables."""
