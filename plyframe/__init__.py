"""plyframe: chess-game analytics on Apache Spark.

Turns PGN archives into a typed games table, scores move-by-move accuracy from
engine evaluations, and builds the opening popularity, accuracy heatmap and
opening explorer reports, all as DataFrame jobs.
"""

__version__ = "0.1.0"
