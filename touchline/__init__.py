"""Football form and fixture analytics on Apache Spark.

The package parses saved statistics pages into typed tables, rates players, teams and their
upcoming schedules, and ranks players for a fantasy squad, for any number of leagues at once.
"""

__version__ = "0.1.0"
