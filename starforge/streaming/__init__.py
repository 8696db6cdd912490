"""Structured Streaming jobs over the revision feed and over folders of CSV drops."""
