"""Runnable jobs: each takes a Spark session and the folder holding the tables.

- ``posts``: per-post enrichment (reaction totals, tag lists, mentions, parsed
  times), hourly author and tag trends, and the all-time rankings.
- ``profiles``: table shape, counter statistics and box plots, column profiles
  (exact and sketched), missing values, cleaned-post distributions, the time
  histogram, dedupe, cleaning and the author lookup written as CSV.
- ``records``: payload text, first reads, post and mapped decoding, the
  quarantine of rejects, record encoding, the load of each shard, and batch
  backfills of the record-stream rankings.
- ``streams``: the streaming jobs run to the end of the available input
  (record-stream trends, rolling windows, monitors, leaderboards, start
  positions, the archive) and the late-row report.
- ``social``: conversations, tags used together, the history of each tag, rising
  tags and influence by mentions.
- ``signal`` and ``costs``: anomaly episodes, the learned anomaly score, and
  cost roll-ups, days of unusual cost, report flattening and current costs.

Jobs with an exact answer keep DuckDB expected-result SQL beside them as
``<JOB>_SQL`` constants over views named after the tables.
"""
