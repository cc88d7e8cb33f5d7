"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Every operator reads its documents through :func:`ringup.llm.common.tables.select_documents`: rows with a
null id are dropped, rows that share an id are treated as one document, and undeclared columns are ignored.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
