"""Queries and jobs composed from the operators.

Every public function here takes ``(spark, root, **parameters)``, where
``root`` is a folder holding the stored tables as ``<name>.parquet``, and
returns a DataFrame.  Jobs that write also take or create an output location
under the session's shared folder.
"""
