"""tablescout: automated exploratory analysis of business tables on Spark.

Profile undocumented tables, infer what each column means, repair common
quality problems with an audit trail, discover join keys and combine the
tables, then compute trends, correlations, anomalies, distributions and
segments and turn them into findings.  Every operator takes and returns
Spark DataFrames.
"""

from pyspark import cloudpickle as _cloudpickle

# The few Python helpers that run inside tasks (header de-duplication, double
# formatting) ship by value, so executors need no installed copy of the package.
_cloudpickle.register_pickle_by_value(__import__(__name__))

__version__ = "0.1.0"
