"""tagloom: training-set curation, batch scoring and evaluation for text classifiers on Spark.

The few operators that run Python on executors (tokenizing, model scoring,
gradient passes) ship their code with the job: the package registers itself
to be pickled by value, so executors need only pyspark, numpy, pandas and
pyarrow, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
