"""Readers and writers for raw tables, CSV deliveries, published tables and the result history."""
