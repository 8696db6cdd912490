"""starforge: turn raw road-collision extracts into a queryable star schema on Spark.

The package is organised by layer:

* ``functions``  -- ``Column -> Column`` building blocks (text, numbers, time, JSON).
* ``sources``    -- readers for the raw inputs (extract tables, CSV files, saved responses).
* ``operators``  -- ``DataFrame -> DataFrame`` steps (cleaning, keys, dimensions, facts,
  analytics, audits, revisions, sketches, graphs, models).
* ``plans``      -- end-to-end jobs that read inputs from a folder and compose operators.
* ``streaming``  -- Structured Streaming jobs over the revision feed and CSV drops.
"""

__version__ = "0.1.0"
