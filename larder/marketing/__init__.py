"""Marketing pipeline: builds the scorecard, funnel and client profile from clients, leads, campaigns and channels.

Rows with a missing or invalid required value are dropped, because incomplete rows would distort the rates.
"""
