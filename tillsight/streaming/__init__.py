"""Incremental maintenance of marts from sales lines read as a stream."""
