"""Structured Streaming jobs that keep tables current as report files land."""
