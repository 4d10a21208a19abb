"""Column expressions shared by the operators: hex decoding and exact big integers."""
