"""Build entity-by-month panels on Spark and fit regression models on them.

The first configuration relates county climate measures and natural-hazard
attributes to monthly change in home values:

* ``panelwright.sources``   declared schemas, readers and table sinks
* ``panelwright.functions`` column expressions (county keys, NaN handling, periods)
* ``panelwright.operators`` DataFrame -> DataFrame building blocks
* ``panelwright.plans``     whole jobs that read a source folder and write tables
* ``panelwright.streaming`` Structured Streaming variants of the panel jobs
"""

__version__ = "0.1.0"
