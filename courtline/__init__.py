"""courtline: fantasy basketball data pipelines as Spark DataFrame jobs.

The package turns landed scoreboard, box-score and projection data into clean
tables, scores player performances, tracks rosters, fits opponent-adjusted team
ratings, clusters players into archetypes, builds model features and chooses
salary-capped lineups.  Every operator is a function from DataFrames to a
DataFrame; leagues and dates are ordinary key columns, so one job covers every
date of every league.

Sub-packages:

* ``sources``   -- reading landed tables, stored HTML pages and dated outputs.
* ``functions`` -- column expressions (team codes, names, cell parsing, scoring).
* ``operators`` -- the DataFrame operators, grouped by subject.
* ``plans``     -- end-to-end jobs over a folder of landed tables.
* ``streaming`` -- continuous ingestion with Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
