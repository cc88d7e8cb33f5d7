"""Exact algorithms on the bipartite graph whose edges are order-transaction pairs.

Spark splits the pairs into partitions of bounded size, each task resolves what it can locally with
NumPy, and joins combine the results. The output of every iteration is materialized.
"""

from pyspark import cloudpickle

from ringup.operators.graph import kernels

# Serialize the kernels by value with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(kernels)
