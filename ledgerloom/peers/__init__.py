"""Peer comparisons. The data can be skewed: one subsector may hold much of the whole market."""
