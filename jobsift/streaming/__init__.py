"""Structured Streaming jobs for postings and the application tracker."""
