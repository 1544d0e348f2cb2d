"""Readers and writers for tables, lakes and topics."""
