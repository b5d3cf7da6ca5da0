"""General-purpose DataFrame operators that stay exact and evenly distributed under heavy key skew."""
