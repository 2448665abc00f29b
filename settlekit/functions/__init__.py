"""Column builders: null rules, dates, text, shipping rates, page fields."""
