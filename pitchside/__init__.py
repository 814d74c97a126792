"""Fantasy-football player-performance analytics on Spark.

The package turns raw per-fixture player rows into cleaned staging rows,
rolling player and team form, position benchmarks, a model feature table and
season summaries; checks the raw data against declared rules; profiles the
features and the opponent ids; loads drifting CSV feeds; merges a correction
feed; and trains and evaluates a random-forest model of each player's next
score.  Every step is a function from DataFrames to DataFrames, so Catalyst
sees one lazy plan per job.
"""

__version__ = "0.1.0"
