"""Column expressions: dates from file names, text cleaning, HTML extraction, reply parsing."""
