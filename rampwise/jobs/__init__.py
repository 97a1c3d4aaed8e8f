"""Batch jobs for flight scoring, score explanations, headline metrics and export."""
