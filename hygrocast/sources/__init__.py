"""Readers for the stored tables, the sensor topic and weather fetches."""
