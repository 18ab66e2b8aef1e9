"""Music-track ingestion and catalog analytics on Apache Spark.

The pipeline publishes archives of serialized objects to topics, streams their URIs into text files, looks up the
track JSON and flattens it to CSV. Supporting jobs audit the pipeline, keep tables up to date and analyse the catalog.
"""

import sys

from pyspark import cloudpickle

# Serialize executor-side helpers by value so this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
