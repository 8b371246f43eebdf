"""Models for next-day price direction and headline sentiment."""
