"""Readers and writers for the supported file formats, each with an explicit schema."""
