"""Column-level functions: CSV fields, money, text and HTML links."""
