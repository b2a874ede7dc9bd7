"""Occurrence-record integration for biodiversity monitoring, built on Spark.

The package merges herbarium specimens, literature records and citizen-science
observations into one occurrence table, checks each record's elevation against
its species' published range, places records in municipalities and land-cover
polygons, and derives species lists, report tables and a photo-filing manifest.

Modules:

* ``functions``  column expressions (text cleaning, numbers, names, geometry)
* ``sources``    table readers and writers
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the end-to-end jobs and the named queries
* ``streaming``  incremental jobs over the observation export
"""

from encinar.profile import OAK_PROFILE, TaxonProfile

__all__ = ["OAK_PROFILE", "TaxonProfile"]
