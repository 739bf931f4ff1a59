"""radtrack: Spark jobs for geolocated radiation-sensor readings.

The package turns raw sensor readings into daily averages, decodes their
hex-encoded positions, labels each device-day as Moving or Stationary with
one-row flickers smoothed out, and fills missing heights from an elevation
service.  Every job is a DataFrame -> DataFrame function so it composes with
``DataFrame.transform`` and leaves planning to Catalyst.
"""

__all__ = ["session", "schemas"]
