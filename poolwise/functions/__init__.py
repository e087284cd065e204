"""Column expressions shared by every operator: text cleaning, parsing and exact money arithmetic."""
