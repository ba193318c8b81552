"""Outputs: atomically published catalog tables and JDBC tables."""
