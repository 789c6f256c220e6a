"""Column functions. A symbol is one Unicode code point; positions are 0-based symbol offsets."""
