"""amrlake: PySpark jobs that turn landed AMR surveillance exports into Silver and
Gold tables and compute coverage, reporting and data-reliability measures.

Subpackages: ``sources`` (reading and writing tables), ``functions`` (column
expressions), ``operators`` (scalable building blocks), ``plans`` (the jobs)
and ``streaming`` (incremental jobs).
"""
