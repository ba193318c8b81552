"""Spark jobs for regional electricity production exports.

Downloads of a yearly quarter-hour production export become the published
long table of wind, solar and hydro production, from which the dashboard's
region list, series and stacked mix are computed.
"""
