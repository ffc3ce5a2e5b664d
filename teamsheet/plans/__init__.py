"""Jobs: each takes a session and the folder of feed tables and returns a DataFrame."""
