"""Prepare, explore and segment large tables with PySpark.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``sources`` readers and writers, ``plans`` end-to-end batch jobs and ``streaming`` streaming jobs.
"""

__version__ = "0.2.0"
