"""faultline: git-history analytics on Spark.

Loads the commits, file trees and people of many repositories into DataFrames,
flags bug-fix commits from their messages, ranks the files most associated with
fixes ("bugspots"), counts frequent commit-message words, and exports a scored
per-file, per-commit dataset.  Every function takes and returns DataFrames keyed
by ``repo`` so one job covers any number of repositories.
"""

__version__ = "0.1.0"
