"""Generic DataFrame transformations that are independent of the sales schema."""
