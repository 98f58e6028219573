"""Analyses beyond the marts: growth, players, games, the opponent network and estimates."""
