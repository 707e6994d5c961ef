"""Labor and equipment planning for construction schedules on Apache Spark.

A schedule assigns material, labor and equipment to activities. A bill of quantities (BOQ) defines *norms*: the units
of a resource required per unit of an item's material. The library is built around one formula::

    units(activity, item, resource) = material(activity, item) * norm(item, resource)
"""

__version__ = "0.1.0"
