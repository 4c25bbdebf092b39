"""Histogram-based boosted trees and random forests."""
