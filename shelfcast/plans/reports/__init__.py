"""Reporting jobs that break down demand."""
