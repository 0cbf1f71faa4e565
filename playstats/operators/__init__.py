"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame.

* ``staging``   - landed records to ``raw_scrobbles``, ``raw_spotify`` and ``plays``;
* ``loading``   - the incremental API load: per-run marks, appended and rejected records;
* ``pages``     - raw API pages: track elements, declared totals, completeness;
* ``summaries`` - the stored artist, track, album and day summaries;
* ``dashboard`` - KPIs, rankings, activity, heatmaps and trends over a date range;
* ``race``      - the dense month-by-artist grid, running totals and the artist race;
* ``export``    - export load accounting, bad entries, skips and play time;
* ``quality``   - NULL and duplicate checks, summary reconciliation;
* ``approx``    - sketch-based KPIs, heavy hitters and quantiles.
"""
