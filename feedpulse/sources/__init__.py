"""Declared input schemas, schema-checked readers and table writers."""
