"""Column expressions shared by the layers: calendar, labels, numbers, text and ids."""
