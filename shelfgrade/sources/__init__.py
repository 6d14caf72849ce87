"""Readers and writers. Every read uses an explicit schema."""
