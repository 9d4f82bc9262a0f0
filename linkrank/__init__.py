"""Link analysis and counting over revision-history dumps, as Spark DataFrame jobs.

The package turns a dump of blank-line-delimited revision records into revision,
link and rank tables, and runs the batch and streaming jobs built on them:

* ``sources``   -- readers for dump files, saved rank states and the input tables.
* ``functions`` -- column expressions: line splitting, tokens, ISO-8601 times, title folding.
* ``operators`` -- DataFrame -> DataFrame building blocks (parsing, edges, adjacency,
                   rank rounds, graph traversals, sketches).
* ``plans``     -- whole jobs that read the tables and return a result DataFrame.
* ``sinks``     -- text writers for rank states, link lists and counts.
* ``streaming`` -- Structured Streaming jobs over the live revision feed.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming", "session"]


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers inside the task closure.

    Executors then need no installed copy of the package to run its pandas UDFs
    and stateful stream functions.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
