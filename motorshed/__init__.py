"""motorshed: a household vehicle-ownership model on Spark DataFrames.

The package turns the land-use inputs of a travel demand model into zone
totals of households by vehicle class:

* ``operators``  DataFrame-to-DataFrame steps (skims, accessibility, land use,
  households, scoring, summaries);
* ``functions``  Column expressions used by the operators;
* ``sources``    table readers and writers;
* ``plans``      the jobs that chain the operators and write their tables;
* ``streaming``  incremental scoring of arriving person rows.

Every operator is lazy and side-effect free; only the jobs in ``plans`` and
``streaming`` read paths or write tables.
"""

__version__ = "0.2.0"
