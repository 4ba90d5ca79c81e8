"""Structured Streaming jobs. Each resumes from its checkpoint without data loss or duplicates."""
