"""panelcast: daily price-panel analytics and forecasting on Spark.

Every public operator takes DataFrames holding *all* series of a panel,
keyed by ``(item, region)``, and returns a DataFrame. Selecting one series
is a filter, never a loop on the driver.

Subpackages:

* ``sources``   - typed readers and versioned writers for the stores.
* ``functions`` - column expressions (parsing, calendar, formatting).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - end-to-end jobs that read tables from a folder.
* ``streaming`` - Structured Streaming jobs over arriving files.
"""

__version__ = "0.1.0"

NATIONAL = "National"
KEYS = ("item", "region")
