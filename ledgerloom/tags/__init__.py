"""Filing tag analysis: usage statistics and synonym detection."""
