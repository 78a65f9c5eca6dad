"""Every job and report as a function of a session and a data folder, with the season's parameters.

The folder holds the Parquet tables that :class:`graincast.queries.folder.DataFolder` names. A query
that publishes or stores something does so in a scratch folder. To keep such outputs, call the job
in :mod:`graincast.plans` or :mod:`graincast.streaming` with an output folder of your own.
"""
