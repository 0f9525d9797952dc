"""Readers and writers: named tables, API payloads and the landing-to-raw load."""
