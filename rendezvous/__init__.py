"""rendezvous: find vessels that stayed close together at sea, on Spark.

Position reports are cleaned and resampled onto a regular time grid, nearby
vessels are found with a blocked spatial equi-join, sustained proximity becomes
directed raw encounters per segment pair and UTC day, and raw encounters are
merged per vessel pair into encounter tables with reproducible ids.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and no row enters a Python worker.
"""

__version__ = "0.1.0"
