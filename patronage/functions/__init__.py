"""Column expressions: each function here describes one row's arithmetic and starts no job."""
