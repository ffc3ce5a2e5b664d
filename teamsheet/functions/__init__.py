"""Column expressions: player scores, reproducible hashing, tactic bands, constants."""
