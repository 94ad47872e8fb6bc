"""Readers and writers for the raw tables and the file formats around them."""
