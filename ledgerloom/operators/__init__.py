"""Skew-resistant DataFrame operators that stay distributed when one group holds most rows."""
