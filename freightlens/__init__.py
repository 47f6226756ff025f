"""freightlens: shipment-tracking mail analytics on Spark.

The library turns raw mail notifications and order-side replica tables into
answers to one question: which mailbox at each carrier do we write to about a
shipment, and is that habit regular enough to automate?

Layout
------
``sources``    table scans with declared schemas, SQL files, CSV staging, sinks
``functions``  Column-level text, identifier and address functions
``operators``  DataFrame -> DataFrame building blocks (extraction, crosswalk,
               linking, thread logic, contact distributions, reports, graphs,
               sketches, models)
``plans``      end-to-end jobs that compose the operators over a table folder
``streaming``  Structured Streaming jobs over the mail notifications
"""

from freightlens.config import TrackingConfig

__all__ = ["TrackingConfig"]
