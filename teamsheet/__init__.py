"""teamsheet: squad selection analytics on Spark DataFrames.

From club feeds (rosters, availability lists, match appearances, labelled
selection history and match results) the library finds eligible players,
builds performance features, trains and evaluates selection classifiers,
ranks line-ups, chooses tactical plans, assigns formation positions,
shortlists opponents and exports reports and timetables -- for every team
and fixture in one distributed job.
"""

__all__ = ["session", "sources", "functions", "operators", "learning", "plans", "streaming"]
