"""Structured Streaming drivers that reuse the batch loaders."""
