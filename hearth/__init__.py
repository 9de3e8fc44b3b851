"""hearth: property-market analytics on Spark.

Cleans raw listing crawls and portal feeds into typed tables, computes
neighbourhood market metrics with a grid-cell radius join, values properties
from comparable sales and trains price models with Spark MLlib.
"""

__version__ = "0.1.0"
