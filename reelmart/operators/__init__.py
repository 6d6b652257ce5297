"""Generic DataFrame operators that are independent of the catalog domain and handle skewed keys."""
