"""Reading, validating and writing punch data: the punch log, legacy CSV files, the roster."""
