"""Models trained on historical sign-ups and manually curated aliases, each with a held-out evaluation."""
