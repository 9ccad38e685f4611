"""Readers for the event tables, the message broker and its schema registry."""
