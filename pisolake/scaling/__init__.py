"""Skew-tolerant utilities for windows, medians, graphs and nearest neighbours.

One town or one promoted listing can account for a third of all rows. None of these functions
shuffles such a group into a single task.
"""
