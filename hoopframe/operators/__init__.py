"""Relational operators over the feeds: cleaning, games, form, players, statistics."""
