"""End-to-end batch jobs.

Every job takes a SparkSession and a ``source`` (see ``segmentry.sources.catalog``) and returns its
main result as a DataFrame. Jobs that also write tables, reports or models take a ``target``
directory (see ``segmentry.sources.store``) and list those outputs in their docstrings.

* ``roll``: the raw assessor property roll, one row per listing.
* ``parcels``: sold parcels, from acquisition to model-ready tables.
* ``errors``: price estimate error analysis.
* ``shoppers``: loyalty card holder segmentation.
* ``flowers``: flower measurements and clustering.

Jobs that can be expressed in SQL have a DuckDB reference query in an adjacent ``.sql`` file, and
the tests compare the two results.
"""
