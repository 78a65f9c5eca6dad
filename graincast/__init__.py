"""Weekly grain price panels and forecasts on Spark.

``functions``  column expressions: parsing, weeks, distances, error metrics
``sources``    reading inputs, publishing outputs and managing stored tables
``operators``  DataFrame transformations: cleaning, panels, features, neighbours
``models``     price model fitting and multi-step forecasting
``plans``      end-to-end batch jobs, from input paths to published outputs
``streaming``  jobs that update tables incrementally as rows arrive
``queries``    all jobs and reports as functions that take a session and a data directory
"""

__version__ = "0.1.0"
