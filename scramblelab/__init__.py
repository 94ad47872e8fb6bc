"""Spark jobs for tables of 3x3 puzzle-cube scrambles.

The package turns competition scramble exports into solver work, merges and
audits solver result files, scores scrambles with exact fewest-move lengths
from distance tables built by distributed breadth-first search, and reports
averages, distributions and counts over the scored tables.

Sub-packages:

* ``sources``   -- readers and writers for the raw tables and file formats
* ``functions`` -- column expressions (tokens, wide moves, rounding, lookups)
* ``operators`` -- ``DataFrame -> DataFrame`` steps that compose with ``transform``
* ``plans``     -- whole jobs of ``(spark, tables_dir)`` built from operators
* ``llm``       -- jobs on text for language-model training
"""

__all__ = ["geometry", "schema", "session"]
