"""Structured Streaming jobs: funnel counts and the upserting session mart."""
