"""Composed jobs: the study plan and ready-to-run queries."""
