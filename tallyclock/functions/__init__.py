"""Column expressions: parsing and printing of instants, offsets, months and durations."""
