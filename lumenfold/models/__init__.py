"""Learners that fit one model per fold in shared passes over the data."""
